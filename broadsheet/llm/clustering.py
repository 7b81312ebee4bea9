"""Exact integer k-means, using a vector-approximation file (VA-file) for nearest-centroid search.

Each iteration scans the VA-file once. Cluster sums are updated incrementally, so a full vector is
fetched only if its distance bounds overlap or it changes cluster. Its previous assignment is
recomputed from the previous centroids, so tasks are stateless and safe to retry. Each task emits
one row per cluster, regardless of cluster size or the number of duplicate vectors.

Edge cases: a vector is dropped if it is null, has the wrong dimension, or has a null or non-finite
component. Duplicate rows are each counted and returned. Rows with a null ``vec_id`` are clustered,
but are chosen last as initial centroids. Ties go to the lowest cluster ID. There are never more
clusters than vectors, so empty input gives an empty result. Components so far apart that a distance
could overflow 64 bits are rejected; use a smaller ``scale`` for them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.va_file import (
    BITS_PER_DIMENSION,
    ApproximationBlock,
    QuantizationGrid,
    CentroidLookupTables,
    fit_grid,
    write_approximations,
)
from broadsheet.session import materialize_to_parquet

DIMENSIONS = 64
SCALE = 1024
NUM_CLUSTERS = 8
NUM_ITERATIONS = 10
SEED = 3

GRID_SAMPLE_SIZE = 4_096
MAX_TABLE_ENTRIES = 1 << 22
INTERVALS_PER_BLOCK = 1 << 15

ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"
CLUSTER_SCHEMA = "cluster int, centroid array<long>, size long, inertia long"


class ClusteringResult(NamedTuple):
    """Per-vector cluster assignments with squared distances, and per-cluster summaries."""

    assignments: DataFrame
    clusters: DataFrame


def to_fixed_point(
    embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for each valid ``embedding``, mapping each component x to floor(scale * x)."""
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    vector = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    valid_df = embeddings.filter((F.size("embedding") == dimensions) & is_finite)
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = NUM_CLUSTERS,
    rounds: int = NUM_ITERATIONS,
    seed: int = SEED,
    bits: int = BITS_PER_DIMENSION,
    grid_sample: int = GRID_SAMPLE_SIZE,
) -> ClusteringResult:
    """Cluster the output of ``to_fixed_point`` by squared Euclidean distance.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration
    moves the centroid of every non-empty cluster to its mean, rounded down. The quantization grid is fit
    on the first ``grid_sample`` vectors in that hash order, which affects performance but never the result.
    """
    if clusters < 1:
        raise ValueError("clusters must be at least 1")
    spark = vectors.sparkSession
    sampling_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    sampled_vectors = vectors.select(sampling_key.alias("draw"), "vector").orderBy(
        F.asc_nulls_last("draw"), "vector"
    )
    sampled_vectors = (
        sampled_vectors.limit(max(clusters, grid_sample))
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not len(sampled_vectors):
        return ClusteringResult(
            spark.createDataFrame([], ASSIGNMENT_SCHEMA),
            spark.createDataFrame([], CLUSTER_SCHEMA),
        )
    sample = sampled_vectors.flatten().to_numpy().reshape(len(sampled_vectors), -1)
    if sample[:clusters].size << bits > MAX_TABLE_ENTRIES:
        raise ValueError(
            "the lookup tables would not fit in a task: use fewer clusters or bits"
        )

    grid = fit_grid(
        sample,
        *vectors.agg(
            F.min(F.array_min("vector")), F.max(F.array_max("vector"))
        ).first(),
        bits,
    )
    approximations = write_approximations(vectors, grid)
    centroids = _run_kmeans(approximations, grid, sample[:clusters], rounds)
    assignments = materialize_to_parquet(
        _assign_to_centroids(approximations, grid, centroids)
    )
    stats_df = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    stats_by_cluster = {row.cluster: row.asDict() for row in stats_df.collect()}
    cluster_rows = [
        {"cluster": cluster_id, "centroid": centroid, "size": 0, "inertia": 0}
        | stats_by_cluster.get(cluster_id, {})
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    return ClusteringResult(
        assignments,
        spark.createDataFrame(pa.Table.from_pylist(cluster_rows), CLUSTER_SCHEMA),
    )


def assign_vectors(
    vectors: DataFrame,
    clusters: DataFrame,
    bits: int = BITS_PER_DIMENSION,
    grid_sample: int = GRID_SAMPLE_SIZE,
) -> DataFrame:
    """Assign new vectors of the same scale to the nearest of the stored ``clusters``, without updating centroids.

    The clusters may be any subset of those in a ``ClusteringResult``, and keep their IDs. Raises
    ``ValueError`` if there are none, or if the centroid and vector dimensions differ.
    """
    num_entries = clusters.agg(F.sum(F.size("centroid"))).first()[0]
    if not num_entries or num_entries << bits > MAX_TABLE_ENTRIES:
        raise ValueError(
            "there must be a cluster, and no more than the lookup tables of a task can hold"
        )
    cluster_ids, centroids = map(
        np.array, zip(*sorted(clusters.select("cluster", "centroid").collect()))
    )
    sampled_vectors = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(grid_sample)
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not len(sampled_vectors):
        return vectors.sparkSession.createDataFrame([], ASSIGNMENT_SCHEMA)
    sample = sampled_vectors.flatten().to_numpy().reshape(len(sampled_vectors), -1)
    if sample.shape[1] != centroids.shape[1]:
        raise ValueError(
            f"vectors have {sample.shape[1]} components, but centroids {centroids.shape[1]}"
        )

    min_value, max_value = vectors.agg(
        F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    ).first()
    grid = fit_grid(
        sample,
        min(min_value, centroids.min().item()),
        max(max_value, centroids.max().item()),
        bits,
    )
    assignments = _assign_to_centroids(
        write_approximations(vectors, grid), grid, centroids
    )
    return assignments.withColumn(
        "cluster", F.get(F.lit(cluster_ids.astype(np.int32)), "cluster")
    )


def _run_kmeans(
    approximations: DataFrame,
    grid: QuantizationGrid,
    centroids: np.ndarray,
    rounds: int,
) -> np.ndarray:
    prev_centroids = None
    totals = np.zeros((len(centroids), 1 + len(grid.origin)), np.int64)
    for _ in range(rounds):
        totals += _changes(approximations, grid, prev_centroids, centroids)
        sizes, sums = totals[:, :1], totals[:, 1:]
        prev_centroids = centroids
        centroids = np.where(
            sizes > 0, grid.origin + sums // np.maximum(sizes, 1), centroids
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return centroids


def _blocks(
    batches: Iterator[pa.RecordBatch], grid: QuantizationGrid, clusters: int
) -> Iterator[ApproximationBlock]:
    block_size = max(INTERVALS_PER_BLOCK // clusters, 256)
    return (
        ApproximationBlock(batch[i : i + block_size], grid)
        for batch in batches
        for i in range(0, len(batch), block_size)
    )


def _changes(
    approximations: DataFrame,
    grid: QuantizationGrid,
    prev_centroids: np.ndarray | None,
    centroids: np.ndarray,
) -> np.ndarray:
    """Compute the change in each cluster's size and sums when ``centroids`` replace ``prev_centroids``, if any."""
    shape = (len(centroids), 1 + len(grid.origin))

    def compute_partition_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookups = [
            CentroidLookupTables(grid, centers)
            for centers in (centroids, prev_centroids)
            if centers is not None
        ]
        deltas = np.zeros(shape, np.int64)
        for block in _blocks(batches, grid, len(centroids)):
            candidates = [lookup.candidates(block) for lookup in lookups]
            is_unchanged = (np.any(candidates, axis=0).sum(axis=1) == 1) & (
                prev_centroids is not None
            )
            fetch_indices = np.flatnonzero(~is_unchanged)
            vectors = block.fetch(fetch_indices)
            assignments = [
                lookup.nearest(vectors, mask[fetch_indices])[0]
                for lookup, mask in zip(lookups, candidates)
            ]
            is_reassigned = assignments[0] != (
                -1 if prev_centroids is None else assignments[1]
            )
            contributions = np.insert(vectors[is_reassigned], 0, 1, axis=1)
            for ufunc, cluster_ids in zip((np.add, np.subtract), assignments):
                ufunc.at(deltas, cluster_ids[is_reassigned], contributions)
        changed_ids = np.flatnonzero(deltas.any(axis=1))
        yield pa.record_batch(
            [changed_ids, pa.array(list(deltas[changed_ids]), pa.list_(pa.int64()))],
            ["cluster", "gains"],
        )

    partition_deltas = approximations.drop("vec_id").mapInArrow(
        compute_partition_deltas, "cluster long, gains array<long>"
    )
    total_deltas = (
        partition_deltas.select("cluster", F.posexplode("gains"))
        .groupBy("cluster", "pos")
        .agg(F.sum("col"))
        .toArrow()
    )
    cluster_ids, positions, deltas = (
        column.to_numpy() for column in total_deltas.columns
    )
    delta_matrix = np.zeros(shape, np.int64)
    delta_matrix[cluster_ids, positions] = deltas
    return delta_matrix


def _assign_to_centroids(
    approximations: DataFrame, grid: QuantizationGrid, centroids: np.ndarray
) -> DataFrame:
    """Assign each vector to its nearest candidate centroid. Exact distances require fetching every vector."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = CentroidLookupTables(grid, centroids)
        for block in _blocks(batches, grid, len(centroids)):
            cluster_ids, distances = lookup.nearest(
                block.fetch(np.arange(len(block.rows))), lookup.candidates(block)
            )
            columns = [block.rows["vec_id"], cluster_ids.astype(np.int32), distances]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    return approximations.mapInArrow(assign_partition, ASSIGNMENT_SCHEMA)
