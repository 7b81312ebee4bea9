"""Deterministic surrogate IDs for articles ingested without an ID.

Generated IDs are negative to avoid collisions with an archive's existing IDs. They depend only on
an article's origin, so reruns produce the same IDs and one load never affects the IDs of another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESPONSE, RELOAD = 0, 1

FETCH_BITS, POSITION_BITS = 41, 20
PACKED_BITS = 1 + FETCH_BITS + POSITION_BITS


def entry_id(fetch_type: int, fetch_id: Column, position: Column) -> Column:
    """Return the ID of the list entry at ``position`` in a ``RESPONSE`` or ``RELOAD``.

    The three inputs are bit-packed, so IDs cannot collide and increase with the fetch ID and
    position. Only values that do not fit their bit fields are hashed, into a separate ID range.
    """
    in_range = fetch_id.between(0, 2**FETCH_BITS - 1) & position.between(
        0, 2**POSITION_BITS - 1
    )
    packed_id = (
        (fetch_type * 2**FETCH_BITS + fetch_id) * 2**POSITION_BITS
        + position
        - 2**PACKED_BITS
    )
    return F.when(in_range, packed_id).otherwise(
        hashed_id(F.lit(fetch_type), fetch_id, position)
    )


def hashed_id(*cols: Column) -> Column:
    """Derive an ID from 62 bits of the hash of ``cols``."""
    return (
        F.shiftrightunsigned(F.xxhash64(*cols), 64 - PACKED_BITS)
        - 2**PACKED_BITS
        - 2**PACKED_BITS
    )


def require_article_ids(articles_df: DataFrame) -> DataFrame:
    """Add a not-null check on ``article_id`` for jobs that use it as a key. A null raises when evaluated."""
    missing_id_error = F.raise_error(
        F.lit("a row has no article_id; load its batch again to give it one")
    )
    return articles_df.withColumn(
        "article_id", F.coalesce("article_id", missing_id_error)
    )
