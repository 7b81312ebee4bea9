"""Tokenize texts and split the token ids into pieces that fit the training sequence length."""

import json
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from broadsheet.llm.texts import as_bytes, iter_text_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_PIECE_SCHEMA = "piece int, start long, length long, ids binary"

MAX_CACHED_CHUNKS = 600_000
CHUNKS_PER_CALL = 5_000

# A plain byte-level tokenizer starts a new token at these characters when they follow a letter.
CHUNK_DELIMITERS = " \n,."


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes texts exactly as a ``tokenizers`` definition does, without adding special tokens.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split there and each
    distinct chunk is encoded once and cached, which is several times faster. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._can_cut = _splits_at_words(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian unsigned 32-bit integers."""
        if not self._can_cut:
            return self._encode(texts.to_pylist())
        chunks, offsets = _split_into_chunks(as_bytes(texts))
        encoded = chunks.dictionary_encode()
        unique_chunks = as_bytes(encoded.dictionary)
        if len(self._known) > MAX_CACHED_CHUNKS:
            self._known = dict(islice(self._known.items(), MAX_CACHED_CHUNKS // 2))
        ids = np.fromiter(
            map(self._known.get, unique_chunks), object, len(unique_chunks)
        )
        cache_misses = np.flatnonzero(np.equal(ids, None))
        for batch in np.array_split(
            cache_misses, len(cache_misses) // CHUNKS_PER_CALL + 1
        ):
            ids[batch] = np.fromiter(
                self._encode(list(map(bytes.decode, unique_chunks[batch]))),
                object,
                len(batch),
            )
        self._known.update(zip(unique_chunks[cache_misses], ids[cache_misses]))
        ids_by_text = pa.LargeListArray.from_arrays(
            offsets, pa.array(ids, pa.large_binary()).take(encoded.indices)
        )
        return as_bytes(
            pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary()))
        ).tolist()

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        data = ids.values.to_numpy().astype(TOKEN_ID_DTYPE).tobytes()
        byte_offsets = (ids.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize).tolist()
        return [data[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            set(t["content"]) & set(CHUNK_DELIMITERS)
            or t["lstrip"]
            or t["rstrip"]
            or t["single_word"]
            for t in added_tokens
        )
    )


def _split_into_chunks(texts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries. Return the chunks and the index of each text's first chunk."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte characters at or above U+00C0 are never whitespace.
    ends_visible = (
        is_visible
        | np.append(False, (data[:-1] >= 0xC3) & (data[:-1] < 0xE0))[: len(data)]
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & ((data[1:] == ord(" ")) | is_newline[1:])
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[2:-1] |= ends_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(joined)],
    )
    return chunks, np.searchsorted(offsets, text_offsets)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    seq_len: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of at most ``seq_len`` tokens.

    Only longer documents are split. The first piece holds the remainder and all others are full length.
    ``ids`` holds little-endian unsigned 32-bit integers, ``piece`` is a 0-based index, and ``start`` is
    the piece's token offset in the document. A null or empty text produces only ``eos_id``.
    Duplicate rows and rows with a null ``doc_id`` each produce their own pieces.
    """
    with open(tokenizer_path or get_default_tokenizer_path(), encoding="utf-8") as file:
        tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        encoder = tokenizer_bc.value["encoder"]
        for batch in batches:
            for offset, texts in iter_text_batches(batch["text"]):
                pieces = []
                for row, ids in enumerate(encoder.encode(texts), offset):
                    ids += eos_bytes
                    num_tokens = len(ids) // itemsize
                    for piece, end in enumerate(
                        range((num_tokens - 1) % seq_len + 1, num_tokens + 1, seq_len)
                    ):
                        start = max(end - seq_len, 0)
                        pieces.append(
                            (
                                row,
                                piece,
                                start,
                                end - start,
                                ids[start * itemsize : end * itemsize],
                            )
                        )
                row_indices, piece_indices, starts, lengths, token_ids = zip(*pieces)
                columns = [
                    batch["doc_id"].take(pa.array(row_indices)),
                    pa.array(piece_indices, pa.int32()),
                ]
                columns += [
                    pa.array(starts),
                    pa.array(lengths),
                    pa.array(token_ids, pa.binary()),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )

    texts = documents.select(documents["doc_id"].cast("long"), "text")
    return texts.mapInArrow(tokenize_partition, f"doc_id long, {TOKEN_PIECE_SCHEMA}")
