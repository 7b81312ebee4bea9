"""Parse the vocabulary and settings from a SentencePiece protobuf model file."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 32 << 20

# SentencePiece's whitespace marker, and the default surface form of the unknown piece.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

# Protobuf field numbers for the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages, respectively.
PIECE = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
ADDS_SPACE = 3
SQUEEZES_SPACES = 4
MARKS_SPACES = 5

# Protobuf enum values for the piece types and the BPE model type.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE_MODEL_TYPE = 2


class PieceModel(NamedTuple):
    """A parsed model. Pieces use plain spaces instead of the marker, and ``surfaces`` maps each id to its bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    adds_space: bool


def get_default_model_path() -> str:
    """Return the path of the default model under the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def read_model(path: str | None = None) -> PieceModel:
    """Read a BPE model with byte fallback. Raise ``ValueError`` if it is too large or has unsupported settings."""
    file = Path(path or get_default_model_path())
    if file.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{file} is too large to be sent to every executor")
    fields = list(_iter_protobuf_fields(file.read_bytes()))
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_num, b"")))
        for field_num in (TRAINER, NORMALIZER, DENORMALIZER)
    )
    pieces = [
        dict(_iter_protobuf_fields(payload))
        for field_num, payload in fields
        if field_num == PIECE
    ]
    unsupported_checks = {
        "does not merge pairs": trainer.get(MODEL_TYPE) != BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(BYTE_FALLBACK),
        "maps characters": normalizer.get(CHARACTER_MAP)
        or denormalizer.get(CHARACTER_MAP),
        "squeezes spaces": normalizer.get(SQUEEZES_SPACES, True),
        "does not mark spaces before words": trainer.get(SPACE_AS_SUFFIX)
        or not normalizer.get(MARKS_SPACES, True),
        "has user-defined or unused pieces": {p.get(KIND, NORMAL) for p in pieces}
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if errors := [reason for reason, applies in unsupported_checks.items() if applies]:
        raise ValueError(f"{file} is not supported: it {', '.join(errors)}")

    model = PieceModel({}, {}, [0] * 256, [], bool(normalizer.get(ADDS_SPACE, True)))
    for token_id, piece in enumerate(pieces):
        text = piece[TEXT].decode().replace(SPACE_MARK, " ")
        piece_type = piece.get(KIND, NORMAL)
        if piece_type == NORMAL:
            model.ids[text], (model.scores[text],) = token_id, struct.unpack(
                "<f", piece.get(SCORE, bytes(4))
            )
            model.surfaces.append(text.encode())
        elif piece_type == BYTE:
            byte_value = int(text.strip("<>"), 16)
            model.byte_ids[byte_value] = token_id
            model.surfaces.append(bytes([byte_value]))
        else:
            model.surfaces.append(
                trainer.get(UNKNOWN_SURFACE, UNKNOWN_TEXT.encode())
                if piece_type == UNKNOWN
                else b""
            )
    return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value (an integer or bytes) of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_num, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_num, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
