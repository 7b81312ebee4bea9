"""Build an inverted index of byte trigrams and use it to find candidate rows for a phrase.

A text that contains a phrase contains all its trigrams. Fields are padded so that every byte starts
a trigram, which lets one- and two-byte phrases match by prefix. Rows are indexed in bounded blocks,
each with its own posting lists: no list grows with the archive, however common its trigram, and
building them needs no shuffle.
"""

import operator
import sys
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from broadsheet.functions.text import TEXT_FIELDS
from broadsheet.operators.joins import broadcast_if_small
from broadsheet.schemas import DATE, LONG, build_schema

NGRAM_SIZE = 3
PADDING = "\0" * (NGRAM_SIZE - 1)
BLOCK_BYTES = 2 << 20

# Posting lists from several blocks are sorted together, in runs of about this size.
RUN_BYTES = 64 << 20
RUN_BATCH_ROWS = 10_000

# Up to this many terms are pushed down to the file reader, which skips pages containing none of them.
MAX_PUSHDOWN_TERMS = 1_000
MAX_PUSHDOWN_RANGES = 50

POSTING_SCHEMA = build_schema(
    batch_date=DATE, block=LONG, gram=BinaryType(), addresses=ArrayType(LONG)
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_postings(
    articles: DataFrame,
    address: Column,
    block_bytes: int = BLOCK_BYTES,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Build a posting list of row ``addresses`` per block and ``gram``. Each block covers one batch date.

    Output is emitted in runs sorted by date and trigram. A task buffers one run, regardless of input size.
    """

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("batch_date")
            days = batch["batch_date"].cast(pa.int32()).to_numpy()
            block_numbers = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // block_bytes
            )
            boundaries = [
                0,
                *(np.flatnonzero(np.diff(days) | np.diff(block_numbers)) + 1).tolist(),
                len(batch),
            ]
            yield from (
                _build_block_postings(batch[start:end])
                for start, end in zip(boundaries, boundaries[1:])
            )

    text = F.concat_ws(PADDING, *map(F.lower, TEXT_FIELDS), F.lit(PADDING)).cast(
        "binary"
    )
    texts = articles.select("batch_date", address.alias("address"), text.alias("text"))
    return texts.mapInArrow(
        lambda batches: _iter_sorted_runs(index_blocks(batches), run_bytes),
        POSTING_SCHEMA,
    )


def _iter_sorted_runs(
    blocks: Iterator[pa.RecordBatch], run_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        run, buffered_bytes = [block], block.nbytes
        while buffered_bytes < run_bytes and (block := next(blocks, None)) is not None:
            run.append(block)
            buffered_bytes += block.nbytes
        postings = pa.concat_batches(run).sort_by(
            [("batch_date", "ascending"), ("gram", "ascending")]
        )
        yield from (
            postings[start : start + RUN_BATCH_ROWS]
            for start in range(0, len(postings), RUN_BATCH_ROWS)
        )


def _build_block_postings(block: pa.RecordBatch) -> pa.RecordBatch:
    texts = block["text"].to_pylist()
    addresses, address_indices = np.unique(
        block["address"].to_numpy(), return_inverse=True
    )
    data = np.frombuffer(b"".join(texts) + PADDING.encode(), np.uint8).astype(np.int64)
    grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    pairs = np.sort(grams << 32 | np.repeat(address_indices, list(map(len, texts))))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    offsets = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    gram_bytes = (
        (pairs[offsets] >> 32)
        .astype(">u4")
        .view(np.uint8)
        .reshape(-1, 4)[:, 1:]
        .tobytes()
    )
    columns = [
        pa.repeat(block["batch_date"][0], len(offsets)),
        np.full(len(offsets), uuid.uuid4().int % 2**62),
        pa.Array.from_buffers(
            pa.binary(NGRAM_SIZE), len(offsets), [None, pa.py_buffer(gram_bytes)]
        ).cast(pa.binary()),
        pa.ListArray.from_arrays(
            np.append(offsets, len(pairs)), addresses[pairs & 0xFFFFFFFF]
        ),
    ]
    return pa.record_batch(columns, POSTING_SCHEMA.names)


def extract_search_terms(phrases: DataFrame) -> DataFrame:
    """Explode each lowercase ``needle`` into distinct ``term`` rows: its trigrams, or itself if shorter."""
    phrase_bytes = F.col("needle").cast("binary")
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.length(phrase_bytes) - NGRAM_SIZE + 1, F.lit(1))
    )
    terms = F.array_distinct(
        F.transform(
            start_positions, lambda pos: F.substring(phrase_bytes, pos, NGRAM_SIZE)
        )
    )
    phrase_terms = phrases.select("needle").distinct().withColumn("terms", terms)
    return phrase_terms.select(
        "needle", F.size("terms").alias("terms"), F.explode("terms").alias("term")
    )


def candidates(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each ``needle`` with the ``batch_date`` and ``address`` of every row containing all its terms.

    Posting lists are intersected per block, so only the intersection is exploded.
    """
    terms = broadcast_if_small(extract_search_terms(phrases))
    prefixes = F.array(*(F.substring("gram", 1, i + 1) for i in range(NGRAM_SIZE)))
    matched_postings = (
        postings.filter(_build_pushdown_filter(terms))
        .withColumn("term", F.explode(prefixes))
        .join(terms, "term")
    )
    blocks = matched_postings.groupBy("needle", "terms", "batch_date", "block").agg(
        F.collect_list("addresses").alias("lists")
    )
    intersection = F.aggregate("lists", F.col("lists")[0], F.array_intersect)
    addresses = F.when(
        F.octet_length("needle") < NGRAM_SIZE, F.array_distinct(F.flatten("lists"))
    ).otherwise(intersection)
    matched_blocks = blocks.filter(F.size("lists") >= F.col("terms"))
    return matched_blocks.select(
        "needle", "batch_date", F.explode(addresses).alias("address")
    ).distinct()


def _build_pushdown_filter(terms: DataFrame) -> Column:
    """Build a predicate that lets the reader skip pages. It is only an optimization; the join determines matches."""
    term_values = [
        bytes(term)
        for (term,) in terms.select("term").distinct().take(MAX_PUSHDOWN_TERMS + 1)
    ]
    prefix_ranges = [
        F.col("gram").between(term, term.ljust(NGRAM_SIZE, b"\xff"))
        for term in term_values
        if len(term) < NGRAM_SIZE
    ]
    if (
        len(term_values) > MAX_PUSHDOWN_TERMS
        or len(prefix_ranges) > MAX_PUSHDOWN_RANGES
    ):
        return F.lit(True)
    return reduce(
        operator.or_,
        prefix_ranges,
        F.col("gram").isin([term for term in term_values if len(term) == NGRAM_SIZE]),
    )
