"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

A window is a ``min_length``-byte substring of one document. A byte is removed if it lies in a window
that also occurs earlier: in a document with a smaller id, or at a lower offset in the same document.
Suffixes that start with equal windows are adjacent in a suffix array, and the earliest is kept.

A single suffix array would be many times the corpus size, so suffixes are first partitioned into blocks:

1. A window's anchor (minimizer) is its substring with the lowest hash. Equal windows have equal
   anchors, and adjacent windows usually share one; such a run of windows is a passage.
2. If an anchor occurs only once, its windows are unique. Only the others are duplicate candidates.
3. Candidate passages are extracted from their texts and deduplicated, keeping the earliest.
4. Passages with the same anchor are shuffled to one block, whose suffixes are sorted bucket by bucket
   with a difference cover to find the first occurrence of each window. A hot anchor is salted across
   several blocks, and their first occurrences are repartitioned by longer anchors.
5. Candidate windows that are not first occurrences are removed from their documents.

Hashes only decide where bytes are compared, so the result is exact.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.text import fingerprint
from broadsheet.llm.suffix_sort import BUCKET_SIZE, iter_sorted_buckets
from broadsheet.llm.texts import as_bytes, combine, sliding_windows
from broadsheet.operators.joins import (
    join_null_safe,
    broadcast_if_small,
    split_hot_keys,
)
from broadsheet.session import scratch_space, materialize_to_parquet

MIN_LENGTH = 100
ANCHOR_BYTES = 32
MAX_PASSAGES_PER_ANCHOR = 4096

# Bits used to encode a byte position. Long texts are anchored in chunks of about 2**PLACE_BITS bytes.
PLACE_BITS = 20

RUNS = "doc_id long, start int, windows int"
PASSAGES = "anchor long, passage binary, doc_id long, start int"
RESULT = "doc_id long, n_bytes long, kept binary, removed array<struct<start long, end long>>"


def _iter_passages(
    text: bytes, min_length: int, level: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the anchors, start offsets and window counts of a text's passages.

    Each ``level`` reseeds the hash and doubles the anchor length, up to the full window.
    """
    width = min(ANCHOR_BYTES << level, min_length)
    hashes_per_window = min_length - width + 1
    stride = (1 << PLACE_BITS) - min_length
    for offset in range(0, len(text) - min_length + 1, stride):
        hashes = sliding_windows(
            text[offset : offset + stride + min_length - 1], 8, "<u8"
        ) ^ np.uint64(level)
        hashed_bytes = 8
        while hashed_bytes < width:
            step = min(hashed_bytes, width - hashed_bytes)
            hashes = combine(hashes[:-step], hashes[step:])
            hashed_bytes = hashed_bytes + step
        minimizers = hashes >> np.uint64(PLACE_BITS) << np.uint64(
            PLACE_BITS
        ) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        boundaries = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
        )
        positions = minimizers[boundaries[:-1]] & np.uint64((1 << PLACE_BITS) - 1)
        yield hashes[positions].view(np.int64), boundaries[:-1] + offset, boundaries[
            1:
        ] - boundaries[:-1]


def _find_candidate_passages(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the passages whose anchor occurs more than once.

    Duplicates within a batch are detected locally. Only one representative per batch is shuffled by
    its anchor, and the rest are spread across partitions so that a frequent anchor causes no skew.
    """

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passage_arrays = [
                (np.full(len(anchors), doc_id), starts, counts, anchors)
                for doc_id, text in zip(
                    batch["doc_id"].to_numpy(), as_bytes(batch["text"])
                )
                for anchors, starts, counts in _iter_passages(text, min_length)
            ]
            if not passage_arrays:
                continue
            ids, starts, counts, anchors = map(np.concatenate, zip(*passage_arrays))
            _, first_indices, groups, sizes = np.unique(
                anchors, return_index=True, return_inverse=True, return_counts=True
            )
            is_repeated = sizes[groups] > 1
            is_representative = first_indices[groups] == np.arange(len(anchors))
            columns = [
                ids,
                starts.astype(np.int32),
                counts.astype(np.int32),
                anchors,
                is_repeated,
                is_representative,
            ]
            yield pa.record_batch(
                columns,
                ["doc_id", "start", "windows", "anchor", "repeated", "is_delegate"],
            )

    passages = texts.mapInArrow(
        compute_anchors, f"{RUNS}, anchor long, repeated boolean, is_delegate boolean"
    )
    shuffle_key = F.when(F.col("is_delegate"), F.col("anchor")).otherwise(
        F.xxhash64("doc_id", "start")
    )
    # A representative's shuffle key is its anchor, so only the other rows need to carry both.
    keyed = passages.select(
        "doc_id",
        "start",
        "windows",
        "repeated",
        shuffle_key.alias("meeting"),
        F.when(~F.col("is_delegate"), F.col("anchor")).alias("anchor"),
    )
    with_counts = keyed.withColumn(
        "met", F.count("*").over(Window.partitionBy("meeting"))
    )
    return with_counts.filter(F.col("repeated") | (F.col("met") > 1)).select(
        "doc_id", "start", "windows", F.coalesce("anchor", "meeting").alias("anchor")
    )


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, min_length: int
) -> DataFrame:
    runs_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "windows", "anchor")).alias("runs")
    )
    runs = texts.join(runs_by_doc, "doc_id").select("doc_id", "text", F.inline("runs"))
    passage = F.substring("text", F.col("start") + 1, F.col("windows") + min_length - 1)
    return runs.select("anchor", passage.alias("passage"), "doc_id", "start")


def _get_earliest_passages(passages: DataFrame, *keys: str) -> DataFrame:
    earliest_position = F.min(F.struct("doc_id", "start")).alias("place")
    return passages.groupBy(*keys).agg(earliest_position).select(*keys, "place.*")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by anchor so that no anchor is split across batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchors = buffer["anchor"].to_numpy()
        if len(anchors) and (last_group_start := np.searchsorted(anchors, anchors[-1])):
            yield buffer[:last_group_start]
            buffer = buffer[last_group_start:]
    if buffer:
        yield buffer


def _find_first_windows(
    block: pa.RecordBatch, min_length: int, bucket_size: int
) -> pa.RecordBatch:
    """Return the runs of windows that are first occurrences in a block, each with its ``offset`` in a ``passage``."""
    block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    passages = as_bytes(block["passage"])
    sizes = np.fromiter(map(len, passages), np.int64, len(passages))
    counts = np.maximum(sizes - min_length + 1, 0)
    row_indices = np.repeat(np.arange(len(block)), counts)
    offsets = np.arange(len(row_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )

    # A passage with a unique anchor has no duplicates, so it can skip the sort.
    _, groups, group_sizes = np.unique(
        block["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    shares_anchor = group_sizes[groups] > 1
    text = b"".join(passages[shares_anchor])
    sizes = sizes * shares_anchor
    needs_sort = shares_anchor[row_indices]
    suffixes = ((np.cumsum(sizes) - sizes)[row_indices] + offsets)[needs_sort]
    is_earliest = np.zeros(len(text), bool)
    for bucket in iter_sorted_buckets(text, suffixes, bucket_size):
        prefixes = sliding_windows(text, min_length)[bucket]
        group_starts = np.flatnonzero(
            np.concatenate([[True], prefixes[1:] != prefixes[:-1]])
        )
        is_earliest[np.minimum.reduceat(bucket, group_starts)] = True

    is_first = ~needs_sort
    is_first[needs_sort] = is_earliest[suffixes]
    row_indices, offsets = row_indices[is_first], offsets[is_first]
    run_starts = np.flatnonzero(
        (np.diff(row_indices, prepend=-1) != 0) | (np.diff(offsets, prepend=-1) != 1)
    )
    doc_offsets = (
        block["start"].to_numpy()[row_indices[run_starts]] + offsets[run_starts]
    )
    columns = [
        doc_offsets.astype(np.int32),
        np.diff(run_starts, append=len(row_indices)).astype(np.int32),
        offsets[run_starts],
    ]
    ids, source_passages = (
        block[name].take(row_indices[run_starts]) for name in ("doc_id", "passage")
    )
    return pa.record_batch(
        [ids, *columns, source_passages],
        ["doc_id", "start", "windows", "offset", "passage"],
    )


def _reanchor_runs(runs: pa.RecordBatch, min_length: int, level: int) -> pa.RecordBatch:
    """Convert the ``runs`` from ``_find_first_windows`` into passages anchored at ``level``."""
    passages = []
    for doc_id, start, num_windows, offset, source_passage in zip(
        *(column.to_pylist() for column in runs.columns)
    ):
        text = source_passage[offset : offset + num_windows + min_length - 1]
        for passage_arrays in _iter_passages(text, min_length, level):
            passages += [
                (
                    anchor,
                    text[position : position + length + min_length - 1],
                    doc_id,
                    start + position,
                )
                for anchor, position, length in zip(
                    *(column.tolist() for column in passage_arrays)
                )
            ]
    fields = {
        "anchor": pa.int64(),
        "passage": pa.binary(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(passages, pa.struct(fields)))


def _sort_blocks(
    passages: DataFrame,
    min_length: int,
    bucket_size: int,
    next_level: int | None = None,
) -> DataFrame:
    """Return the first occurrences in each anchor's block as runs, or as passages if ``next_level`` is set."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            runs = _find_first_windows(block, min_length, bucket_size)
            yield (
                _reanchor_runs(runs, min_length, next_level)
                if next_level
                else runs.select([0, 1, 2])
            )

    blocks = passages.repartition("anchor").sortWithinPartitions("anchor")
    return blocks.mapInArrow(sort_partition, PASSAGES if next_level else RUNS)


def _find_first_occurrences(
    passages: DataFrame,
    min_length: int,
    max_passages: int,
    bucket_size: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the runs of windows that are first occurrences among distinct passages.

    A common phrase can anchor more passages than fit in a block. These hot anchors are salted across
    several blocks, each of which deduplicates its windows. The remaining windows are repartitioned
    into smaller groups by longer anchors, until every anchor fits in one block.
    """
    first_runs = []
    for level in count(1):
        regular, hot = split_hot_keys(passages, ["anchor"], max_passages)
        first_runs.append(_sort_blocks(regular, min_length, bucket_size))
        if hot is None:
            return reduce(lambda acc, df: acc.union(df), first_runs)
        salt_counts = hot.groupBy("anchor").agg(
            F.ceil(F.count("*") / max_passages).alias("shares")
        )
        salted_key = F.xxhash64(
            "anchor", F.pmod(F.xxhash64("doc_id", "start"), F.col("shares"))
        )
        salted = (
            join_null_safe(hot, broadcast_if_small(salt_counts), ["anchor"])
            .withColumn("anchor", salted_key)
            .drop("shares")
        )
        passages = materialize(_sort_blocks(salted, min_length, bucket_size, level))


def _compute_removed_spans(markers: np.ndarray, min_length: int) -> np.ndarray:
    """Return the maximal byte spans covered by candidate windows that are not first occurrences.

    ``markers`` has one row per run: its start, its window count, and 1 for first occurrences or 0 for candidates.
    """
    starts, counts, is_first = markers.T
    boundaries = np.concatenate([starts, starts + counts])
    order = np.argsort(boundaries)
    boundaries = boundaries[order]
    candidate_depth, first_depth = (
        np.cumsum(np.concatenate([flags, -flags])[order])[:-1]
        for flags in (1 - is_first, is_first)
    )
    is_duplicate = (
        (candidate_depth > 0) & (first_depth == 0) & (boundaries[1:] > boundaries[:-1])
    )
    lows = boundaries[:-1][is_duplicate]
    highs = boundaries[1:][is_duplicate] + min_length - 1
    has_gap = lows[1:] > highs[:-1]
    return np.column_stack(
        [
            np.append(lows[:1], lows[1:][has_gap]),
            np.append(highs[:-1][has_gap], highs[-1:]),
        ]
    )


def _as_binary(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return each row's ``doc_id``, binary ``text`` and ``owner``: its id for deduplication, or null if excluded."""
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = documents.select(F.col("doc_id").cast("long"), text, *extra_columns)
    unique, duplicates = split_hot_keys(texts, ["doc_id"], 1)
    with_owner = unique.withColumn("owner", F.col("doc_id"))
    if duplicates is None:
        return with_owner
    min_fingerprints = broadcast_if_small(
        duplicates.groupBy("doc_id").agg(F.min(fingerprint("text")).alias("leading"))
    )
    owner = F.when(fingerprint("text") == F.col("leading"), F.col("doc_id"))
    return with_owner.union(
        join_null_safe(duplicates, min_fingerprints, ["doc_id"]).select(
            *texts.columns, owner
        )
    )


def _collect_run_markers(
    texts: DataFrame, min_length: int, max_passages: int, bucket_size: int
) -> DataFrame:
    """Collect the markers for ``_compute_removed_spans`` into a flat ``marks`` array per ``owner`` with candidates."""
    if max_passages < 2:
        raise ValueError("max_passages must be at least 2")
    if not ANCHOR_BYTES <= min_length < 1 << (PLACE_BITS - 1):
        raise ValueError(
            f"min_length must be at least {ANCHOR_BYTES} and below {1 << (PLACE_BITS - 1)}"
        )
    eligible_texts = texts.select(F.col("owner").alias("doc_id"), "text").dropna(
        subset="doc_id"
    )
    candidates = materialize_to_parquet(
        _find_candidate_passages(eligible_texts, min_length)
    )
    with scratch_space(texts.sparkSession) as materialize:
        passages = materialize(
            _extract_passages(eligible_texts, candidates, min_length)
        )
        distinct = materialize(_get_earliest_passages(passages, "anchor", "passage"))
        first_runs = materialize_to_parquet(
            _find_first_occurrences(
                distinct, min_length, max_passages, bucket_size, materialize
            )
        )
    markers = [
        runs.select(
            F.col("doc_id").alias("owner"),
            F.array("start", "windows", F.lit(is_first)).alias("mark"),
        )
        for is_first, runs in enumerate((candidates, first_runs))
    ]
    return (
        markers[0]
        .union(markers[1])
        .groupBy("owner")
        .agg(F.flatten(F.collect_list("mark")).alias("marks"))
    )


def _remove_spans(text: bytes, spans: list[list[int]]) -> bytes:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _find_utf8_boundary(text: bytes, offset: int, step: int) -> int:
    """Return the nearest UTF-8 character boundary from ``offset`` in the direction of ``step``."""
    while 0 < offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset += step
    return offset


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_passages: int = MAX_PASSAGES_PER_ANCHOR,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, ``kept`` bytes and maximal ``removed`` spans.

    Offsets are in UTF-8 bytes, and a span boundary may fall inside a character. Null and empty texts
    yield no bytes, and long texts are searched in full. Duplicate rows count as one document, and each
    gets its result. If different texts share a ``doc_id``, the one with the smallest SHA-256 is
    canonical. The others, like rows with a null ``doc_id``, cannot be ordered and are returned
    unchanged. Empty input returns an empty result.
    """
    texts = _as_binary(documents)
    markers_by_doc = _collect_run_markers(texts, min_length, max_passages, bucket_size)

    def remove_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            sizes, kept, removed = [], [], []
            for text, markers in zip(
                as_bytes(batch["text"]), batch["marks"].to_numpy(zero_copy_only=False)
            ):
                spans = (
                    []
                    if markers is None
                    else _compute_removed_spans(
                        markers.reshape(-1, 3), min_length
                    ).tolist()
                )
                sizes.append(len(text))
                kept.append(_remove_spans(text, spans))
                removed.append(list(map(tuple, spans)))
            columns = [
                pa.array(sizes, pa.int64()),
                pa.array(kept, pa.binary()),
                pa.array(removed, pa.list_(span_type)),
            ]
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", "n_bytes", "kept", "removed"]
            )

    return (
        texts.join(markers_by_doc, "owner", "left")
        .drop("owner")
        .mapInArrow(remove_duplicate_spans, RESULT)
    )


def drop_repeats(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from ``text``, preserving all rows and columns.

    Characters that a span only partly covers are kept, so the text remains valid UTF-8. A null text
    stays null, and a later duplicate of a long text becomes empty. Other edge cases are handled as in
    ``remove_repeats``.
    """

    def deduplicate_text(
        text: bytes | None, markers: np.ndarray | None
    ) -> bytes | None:
        if text is None or markers is None:
            return text
        spans = _compute_removed_spans(markers.reshape(-1, 3), min_length).tolist()
        aligned = [
            [_find_utf8_boundary(text, start, 1), _find_utf8_boundary(text, end, -1)]
            for start, end in spans
        ]
        return _remove_spans(text, aligned)

    @F.arrow_udf("binary")
    def deduplicate_udf(texts: pa.Array, markers: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    deduplicate_text,
                    as_bytes(texts),
                    markers.to_numpy(zero_copy_only=False),
                )
            ),
            pa.binary(),
        )

    texts = _as_binary(documents, F.struct("*").alias("document"))
    with_markers = texts.join(
        _collect_run_markers(texts, min_length, MAX_PASSAGES_PER_ANCHOR, BUCKET_SIZE),
        "owner",
        "left",
    )
    text = deduplicate_udf("document.text", "marks").cast("string")
    return with_markers.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")
