"""Near-duplicate detection with SimHash (Charikar, 2002), using a meet-in-the-middle search.

Two fingerprints within Hamming distance r share a bit-flipped variant within half of r of each. Every
distinct fingerprint therefore emits its variants, the variants are shuffled, and collisions are
paired, deduplicated and verified. Equal fingerprints are merged beforehand, so the rows per variant
are bounded by the size of a small Hamming ball and there can be no hot keys.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from broadsheet.llm.texts import as_bytes, make_text_udf
from broadsheet.operators.graphs import connected_components
from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.session import scratch_space, materialize_to_parquet

NUM_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HUBS_PER_TASK = 400_000


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half the XXH64 hashes of its word shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer words
    than a shingle is treated as one shingle. A null text or one with no words has fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, NUM_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [compute_fingerprint(text) for text in as_bytes(texts)]

    return make_text_udf(compute_fingerprints, "long")(text)


def _generate_bit_masks(bits: range, num_flips: int) -> list[int]:
    """Return every signed 64-bit mask with exactly ``num_flips`` of the given bits set."""
    unsigned = [
        sum(1 << bit for bit in set_bits) for set_bits in combinations(bits, num_flips)
    ]
    return np.array(unsigned, np.uint64).view(np.int64).tolist()


def _explode_masks(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    mask_array = F.split(F.lit(",".join(map(str, masks))), ",").cast("array<long>")
    return fingerprints.select(F.explode(mask_array).alias("mask"), "fingerprint")


def _repartition_by_variant(variants: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by ``variant``. Only its mask and fingerprint are shuffled, as they compress far better."""
    variant = F.col("fingerprint").bitwiseXOR(F.col("mask"))
    return variants.repartition(num_partitions, variant).select(
        variant.alias("variant"), "fingerprint"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct fingerprints within Hamming distance ``max_distance``.

    Every fingerprint emits its full Hamming ball of radius ``max_distance // 2``. An odd distance
    needs one more bit flip on one side. Such a pair differs in parity and has most of its differing
    bits in one 32-bit half, so only even-parity fingerprints emit that outer shell, and only within
    each half. This skips three quarters of the shell without missing any pair.

    Any fingerprint that emits a variant is within ``max_distance`` of those whose ball contains it.
    Each is paired with the smallest of those, the variant's hub, which connects them without
    enumerating every pair.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError(
            "max_distance must be from 0 to 5: the balls grow too large beyond that"
        )
    radius = max_distance // 2
    ball_masks = [
        mask
        for num_flips in range(radius + 1)
        for mask in _generate_bit_masks(range(NUM_BITS), num_flips)
    ]
    variants = ball_variants = _explode_masks(fingerprints, ball_masks)
    if max_distance % 2:
        shell_masks = _generate_bit_masks(
            range(NUM_BITS // 2), radius + 1
        ) + _generate_bit_masks(range(NUM_BITS // 2, NUM_BITS), radius + 1)
        variants = ball_variants.union(
            _explode_masks(
                fingerprints.filter(F.bit_count("fingerprint") % 2 == 0), shell_masks
            )
        )

    num_partitions = fingerprints.count() * len(ball_masks) // HUBS_PER_TASK + 1
    hubs = (
        _repartition_by_variant(ball_variants, num_partitions)
        .groupBy("variant")
        .agg(F.min("fingerprint").alias("hub"))
    )
    collisions = _repartition_by_variant(variants, num_partitions).join(
        hubs.hint("shuffle_hash"), "variant"
    )
    pairs = collisions.select(
        F.least("fingerprint", "hub").alias("a"),
        F.greatest("fingerprint", "hub").alias("b"),
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.filter(distance.between(1, max_distance)).distinct()


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``: the smallest id in its connected component.

    Long texts are hashed in full, and texts with no words are grouped like any other. Duplicate rows
    are each returned. A null ``doc_id`` is ignored when choosing the id, so a group with only null ids
    has a null ``component_id``. Empty input returns an empty result.
    """
    hashed = materialize_to_parquet(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    with scratch_space(documents.sparkSession) as materialize:
        distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        # Each row is about to explode into hundreds, so repartition explicitly instead of sizing files by bytes.
        distinct = materialize(
            distinct.repartition(
                int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            )
        )
        components = connected_components(
            find_near_duplicate_edges(distinct, max_distance)
        )
        members = materialize(
            join_null_safe(
                components.withColumnRenamed("node", "fingerprint"),
                distinct,
                ["fingerprint"],
            )
        )
        component_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        assignments = join_null_safe(members, component_ids, ["component"]).select(
            "fingerprint", "component_id"
        )
        groups = join_null_safe(distinct, assignments, ["fingerprint"], "left")
        groups = materialize_to_parquet(
            groups.select(
                "fingerprint",
                F.coalesce("component_id", "first_id").alias("component_id"),
            )
        )
    return join_null_safe(hashed, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows that share a ``doc_id`` count as one document, and the first in text order is kept. Rows with a
    null ``doc_id`` cannot be matched back to a group, so they are not compared and are all kept.
    """
    groups = group_near_duplicates(
        documents.dropna(subset="doc_id"), shingle_words, max_distance
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    # Flag only the ids that are dropped or have multiple rows, and rank only the rows of duplicate ids.
    flagged_ids = broadcast_if_small(
        id_stats.filter(~F.col("stays") | (F.col("rows") > 1)).drop("rows")
    )
    packed = documents.select("doc_id", F.struct("*").alias("document"))
    deduplicated = packed.join(flagged_ids, "doc_id", "left_anti")
    if not flagged_ids.filter("stays").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("document.text")
        )
        duplicates = packed.join(
            flagged_ids.filter("stays"), "doc_id", "left_semi"
        ).withColumn("place", row_number)
        deduplicated = deduplicated.union(
            duplicates.filter(F.col("place") == 1).drop("place")
        )
    return deduplicated.select("document.*")
