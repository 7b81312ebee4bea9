"""FracMinHash document sketches (Irber et al., 2022).

A sketch keeps every shingle hash below a fixed fraction of the hash range. It therefore grows with
the text, and an excerpt's sketch is a subset of the full text's sketch. This makes it possible to
detect a short document inside a very long one, and to merge sketches by set union.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.texts import combine, hash_strings, split_words, make_text_udf
from broadsheet.operators.joins import join_null_safe

SHINGLE_WORDS = 5
SCALE = 8
MAX_HASH = 2**63 - 1


def sketch_text(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a text's sorted, distinct word-shingle hashes in the lowest 1/``scale`` of the hash range.

    Hashing is case-insensitive. A text shorter than a shingle counts as one shingle. A null text, or one
    with no words, has an empty sketch, and a short text may too. Long texts are never truncated.
    """
    if scale < 1 or shingle_words < 1:
        raise ValueError("scale and shingle_words must be at least 1")

    def sketch_batch(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
        return [
            _downsample_hashes(_hash_shingles(word_hashes, shingle_words), scale)
            for word_hashes in words.by_text(hashes)
        ]

    return make_text_udf(sketch_batch, "array<long>")(text)


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, width):
        shingles = combine(shingles, word_hashes[offset : offset + num_shingles])
    return (shingles >> np.uint64(1)).view(np.int64)


def _downsample_hashes(hashes: np.ndarray, scale: int) -> np.ndarray:
    return np.unique(hashes[hashes <= MAX_HASH // scale])


def sketch_documents(
    documents: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``sketch`` for every row, including duplicate rows and null IDs."""
    return documents.select(
        "doc_id", sketch_text("text", scale, shingle_words).alias("sketch")
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query``'s shingles that occur in ``reference``, given their sketches.

    Returns null if the ``query`` sketch is empty. Use a smaller scale when sketching short texts.
    """
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a single string, with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def merge_sketches(
    sketches: DataFrame, group_cols: Sequence[str] = (), scale: int = SCALE
) -> DataFrame:
    """Merge the sketches in each group, returning one row per group and ``hash``.

    The result equals the sketch of all the group's shingles, and is never collected into a single row.
    """
    hashes = sketches.select(*group_cols, F.explode("sketch").alias("hash"))
    return hashes.filter(F.col("hash") <= MAX_HASH // scale).distinct()


def estimate_containment_in_merged(
    sketches: DataFrame, merged_sketch: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id``'s shingles in a merged sketch.

    The estimate is null for a document too short to have any hash below the threshold.
    """
    reference_hashes = merged_sketch.select(
        "hash", F.lit(1.0).alias("found")
    ).distinct()
    downsampled_sketch = F.filter("sketch", lambda value: value <= MAX_HASH // scale)
    hashes = sketches.select(
        "doc_id", F.explode_outer(downsampled_sketch).alias("hash")
    )
    match_indicator = F.when(F.col("hash").isNotNull(), F.coalesce("found", F.lit(0.0)))
    return (
        join_null_safe(hashes, reference_hashes, ["hash"], "left")
        .groupBy("doc_id")
        .agg(F.avg(match_indicator).alias("containment"))
    )
