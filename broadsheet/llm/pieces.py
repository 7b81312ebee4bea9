"""Encode and decode texts with a merge-type SentencePiece model, by a table of prefixes.

Such a model merges the best-scoring pair of neighbours again and again, the leftmost among equals.
A sequence of pieces is what that leaves exactly if every two neighbours in it are compatible: on
their own they would end up as those two (Berglund and van der Merwe, 2023; van Antwerpen and
Neubeck, 2024). So each prefix of a text has one possible last piece. An Aho-Corasick automaton
lists the pieces that end at each position, and the table stores the one that is compatible with
the entry at its start. The ids are then read off backwards. No text is ever merged, and the time is
linear in its length. Neither direction shuffles.

Odd input: null and empty texts have no ids, and null or empty ids decode to the empty text. Texts
of any length are encoded whole. A character outside the vocabulary becomes the ids of its bytes,
and the name of a special piece is ordinary text. A null id, or one outside the vocabulary, decodes
to U+FFFD, as does each byte that is not part of a character. Repeated rows and rows with a null
``doc_id`` are each returned. An empty table gives an empty result.
"""

import math
import re
import struct
from collections.abc import Iterator
from itertools import islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.piece_model import SPACE_MARK, PieceModel, read_model
from broadsheet.llm.texts import as_bytes, iter_text_batches

# What a worker remembers between batches. Longer words are too rare to be worth their memory.
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 1_000_000
LONGEST_REMEMBERED = 24

ID_TYPE = np.dtype("<i4")
REPLACEMENT = "�"
STRAY_BYTE = re.compile("[\udc80-\udcff]")

# One step on a piece's way from its characters: the first and the last symbol, and the next merge's score.
Step = tuple[str, str, float]


class Encoder:
    """Turns texts into ids, inside a task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._packed = {
            piece: struct.pack("<i", number) for piece, number in model.ids.items()
        }
        self._histories: dict[str, list[Step]] = {}
        self._words: dict[bytes, bytes] = {}
        # For each piece, whether it fits after the pieces that it has met.
        self._fits = {piece: {} for piece in model.scores if len(piece) > 1}
        self._pairs = 0
        self._automaton = ahocorasick.Automaton()
        for piece, fits in self._fits.items():
            self._automaton.add_word(piece, (piece, len(piece) - 1, fits))
        self._automaton.make_automaton()
        # Unless a piece has a space after another character, every word starts the table afresh.
        self._by_word = not any(" " in piece.lstrip(" ") for piece in model.scores)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, without begin or end ids. Each distinct word is encoded once."""
        words, firsts = self._cut(texts)
        distinct = words.dictionary_encode()
        if len(self._words) > REMEMBERED_WORDS:
            self._words = dict(islice(self._words.items(), REMEMBERED_WORDS // 2))
        known = self._words.get
        packed = [
            known(word) or self._encode_word(word)
            for word in as_bytes(distinct.dictionary)
        ]
        ends = np.cumsum([0, *map(len, packed)]) // ID_TYPE.itemsize
        by_word = pa.ListArray.from_arrays(
            ends, np.frombuffer(b"".join(packed), ID_TYPE)
        ).take(distinct.indices)
        return pa.ListArray.from_arrays(by_word.offsets.take(firsts), by_word.values)

    def prefix_table(self, text: str) -> list[str]:
        """The last piece of each prefix of ``text``, by the prefix's length.

        Exactly one piece fits at each position. So if no longer one does, it is the character itself.
        """
        last, filled = ["", *text], -1
        for at, (piece, back, fits) in self._automaton.iter(text) if self._fits else ():
            if at != filled:
                before = last[at - back]
                if fits[before] if before in fits else self._test(before, piece):
                    last[at + 1], filled = piece, at
        return last

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All words with the spaces before them, and the index of each text's first word."""
        lead = b" " * self._model.adds_space
        spaced = [
            lead + text if text else b""
            for text in as_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        ]
        joined = b"".join(spaced)
        bounds = np.cumsum([0, *map(len, spaced)])
        is_space = np.frombuffer(joined, np.uint8) == ord(" ")
        is_cut = np.zeros(len(joined) + 1, bool)
        is_cut[1:-1] = is_space[1:] & ~is_space[:-1] & self._by_word
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(joined)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, buffers
        ), np.searchsorted(cuts, bounds)

    def _encode_word(self, word: bytes) -> bytes:
        last = self.prefix_table(word.decode())
        backwards = []
        at = len(last) - 1
        while at:
            piece = last[at]
            backwards.append(self._packed.get(piece) or self._packed_bytes(piece))
            at -= len(piece)
        ids = b"".join(reversed(backwards))
        if len(word) <= LONGEST_REMEMBERED:
            self._words[word] = ids
        return ids

    def _packed_bytes(self, character: str) -> bytes:
        spelled = character.replace(" ", SPACE_MARK).encode()
        return b"".join(
            struct.pack("<i", self._model.byte_ids[value]) for value in spelled
        )

    def _test(self, before: str, piece: str) -> bool:
        self._pairs += 1
        if self._pairs % REMEMBERED_PAIRS == 0:
            for memory in (self._histories, *self._fits.values()):
                memory.clear()
        self._histories.update(
            {
                each: self._history(each)
                for each in (before, piece)
                if each not in self._histories
            }
        )
        lefts = self._histories[before]
        rights = self._histories[piece]
        fits = self._fits[piece][before] = bool(rights) and (
            not before or self._compatible(lefts, rights)
        )
        return fits

    def _history(self, piece: str) -> list[Step]:
        """How merging makes a piece of its characters. There are no steps if it ends in other pieces."""
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._model.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best := max(scores)) == -math.inf:
                return []
            steps.append((symbols[0], symbols[-1], best))
            at = scores.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return [*steps, (piece, piece, -math.inf)]

    def _compatible(self, lefts: list[Step], rights: list[Step]) -> bool:
        """Replay two pieces' histories side by side: no merge across their border may ever be the best."""
        score_of, i, j = self._model.scores.get, 0, 0
        while True:
            (_, before, left), (after, _, right) = lefts[i], rights[j]
            across = score_of(before + after, -math.inf)
            if across > left and across >= right:
                return False
            if right > left:
                j += 1
            elif left > -math.inf:
                i += 1
            else:
                return True


class Decoder:
    """Turns ids into texts, inside a task."""

    def __init__(self, model: PieceModel):
        self._surfaces = np.array([*model.surfaces, REPLACEMENT.encode()], object)
        self._is_control = self._surfaces == b""
        self._after_added_space = {
            n for piece, n in model.ids.items() if model.adds_space and piece[0] == " "
        }

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids. Control pieces have none, and the space that encoding added is taken off."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
        return pa.array(
            [self._text(ids[start:end]) for start, end in pairwise([0, *ends])],
            pa.string(),
        )

    def _text(self, ids: np.ndarray) -> str:
        stray = len(self._surfaces) - 1
        ids = np.where((ids < 0) | (ids > stray), stray, ids)
        is_control = self._is_control[ids]
        # Bytes on either side of a control piece never form one character.
        runs = np.split(ids, np.flatnonzero(is_control)) if is_control.any() else [ids]
        text = "".join(
            _decode_utf8(b"".join(self._surfaces[run].tolist())) for run in runs
        )
        return (
            text[1:]
            if text and ids[is_control.argmin()] in self._after_added_space
            else text
        )


class Aligner:
    """Finds where in their text the ids of an encoding end, inside a task."""

    def __init__(self, model: PieceModel):
        # In UTF-8, every byte but a character's first starts with the bits 10.
        firsts = [
            [byte >> 6 != 2 for byte in surface]
            for surface in (*model.surfaces, REPLACEMENT.encode())
        ]
        self._characters = np.array([sum(own) for own in firsts])
        self._continues = np.array([own[:1] == [False] for own in firsts])
        self._added = int(model.adds_space)

    def ends(self, lists: pa.ListArray) -> pa.ListArray:
        """For each id, how many characters of the text are complete with it."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        stray = len(self._characters) - 1
        ids = np.where((ids < 0) | (ids > stray), stray, ids)
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        bounds = np.append(0, np.cumsum(sizes))
        begun = np.append(0, np.cumsum(self._characters[ids]))
        continues = np.append(self._continues[ids], False)
        continues[bounds] = False
        ends = (
            begun[1:]
            - np.repeat(begun[bounds[:-1]], sizes)
            - continues[1:]
            - self._added
        )
        return pa.ListArray.from_arrays(bounds, np.maximum(ends, 0).astype(np.int32))


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return STRAY_BYTE.sub(REPLACEMENT, data.decode(errors="surrogateescape"))


def _broadcast_model(rows: DataFrame, path: str | None) -> Broadcast:
    return rows.sparkSession.sparkContext.broadcast({"model": tuple(read_model(path))})


def _get_worker_instance(shared: Broadcast, kind: type):
    """A worker keeps a broadcast value between tasks, and with it what is built from the model."""
    if kind.__name__ not in shared.value:
        shared.value[kind.__name__] = kind(PieceModel(*shared.value["model"]))
    return shared.value[kind.__name__]


def encode_documents(
    documents: DataFrame, path: str | None = None, *, round_trip: bool = False
) -> DataFrame:
    """Each row's ``doc_id``, and the ``ids`` of its ``text`` under the model at ``path``.

    ``round_trip`` adds the text ``decoded`` from those ids, without the second worker that
    ``decode_documents`` would take.
    """
    shared = _broadcast_model(documents, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in iter_text_batches(batch["text"]):
                ids = _get_worker_instance(shared, Encoder).encode(texts)
                rows = pa.record_batch(
                    [batch["doc_id"].slice(first, len(texts)), ids], ["doc_id", "ids"]
                )
                yield (
                    rows.append_column(
                        "decoded", _get_worker_instance(shared, Decoder).decode(ids)
                    )
                    if round_trip
                    else rows
                )

    schema = "doc_id long, ids array<int>" + ", decoded string" * round_trip
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, schema
    )


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Each row's ``doc_id``, and the ``text`` for which its ``ids`` stand under the model at ``path``."""
    shared = _broadcast_model(encoded, path)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return _get_worker_instance(shared, Decoder).decode(lists)

    return encoded.select("doc_id", decode("ids").alias("text"))


def with_offsets(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add to the result of ``encode_documents`` the ``ends`` of its ids, by which spans of text become spans of ids.

    An id stands for the code points from the end before it, or 0, up to its own. A character that is
    spelled in bytes belongs to the last of them. Null ids have no ends. A column ``ends`` is replaced.
    """
    shared = _broadcast_model(encoded, path)

    @F.arrow_udf("array<int>")
    def ends(lists: pa.Array) -> pa.Array:
        return _get_worker_instance(shared, Aligner).ends(lists)

    return encoded.withColumn("ends", ends("ids"))
