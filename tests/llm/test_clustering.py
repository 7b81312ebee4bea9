import hashlib
import math

import numpy as np
import pytest

from broadsheet.llm import clustering, queries, va_file
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import with_extra_columns


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(
    rows: list[tuple],
    dimensions: int = 64,
    num_clusters: int = 8,
    num_iterations: int = 10,
) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(1024 * value) for value in values])
        for vec_id, values in rows
        if len(values or []) == dimensions
        and all(value is not None and math.isfinite(value) for value in values)
    ]
    hash_ordered_rows = sorted(
        valid_rows,
        key=lambda row: ("~" if row[0] is None else sha256(f"3:{row[0]}"), row[1]),
    )
    centroids = [vector for _, vector in hash_ordered_rows[:num_clusters]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), n)
            for n, centroid in enumerate(centroids)
        )

    for _ in range(num_iterations):
        assignments = [find_nearest_centroid(vector)[1] for _, vector in valid_rows]
        for cluster_id in set(assignments):
            members = [
                vector
                for (_, vector), assigned_id in zip(valid_rows, assignments)
                if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    assigned_rows = [
        (vec_id, *find_nearest_centroid(vector)[::-1]) for vec_id, vector in valid_rows
    ]
    inertias = [
        sum(distance for _, assigned_id, distance in assigned_rows if assigned_id == n)
        for n in range(len(centroids))
    ]
    return [
        (
            *row,
            inertias[row[1]],
            sum(inertias),
            sha256(",".join(map(str, centroids[row[1]]))),
        )
        for row in assigned_rows
    ]


def make_blobs(count: int, dimensions: int = 64, spread: float = 0.3) -> list[tuple]:
    rng = np.random.default_rng(count)
    centers = rng.normal(size=(8, dimensions))
    points = centers[np.arange(count) % 8] + spread * rng.normal(
        size=(count, dimensions)
    )
    return list(enumerate(points.astype(np.float32).tolist(), -5))


def make_embeddings_df(spark, rows: list[tuple]):
    return with_extra_columns(
        feed.make_df(spark, "vec_id long, embedding array<float>", rows)
    )


INVALID_EMBEDDINGS = [
    None,
    [],
    [0.5] * 63,
    [0.5] * 65,
    *([0.5] * 63 + [bad] for bad in (None, math.nan, math.inf, -math.inf)),
]
TABLES = {
    "odd": [
        *make_blobs(200, spread=2),
        *enumerate(INVALID_EMBEDDINGS, 500),
        (None, [-0.25] * 64),
        (600, [4096.0] * 64),
    ],
    "a third are copies": [
        *make_blobs(100),
        *((n, [0.125] * 64) for n in range(500, 550)),
        *make_blobs(100)[:3],
    ],
    "all tie": [(n, [1.0] * 64) for n in range(20)],
    "fewer than clusters": [*make_blobs(3), (None, [0.0] * 64)],
    "none usable": list(enumerate(INVALID_EMBEDDINGS)),
    "empty": [],
}


@pytest.mark.parametrize("name", TABLES)
def test_embedding_clusters_match_reference_k_means(spark, tmp_path, name):
    make_embeddings_df(spark, TABLES[name]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual_df = queries.embedding_clusters(spark, str(tmp_path))
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert sorted_rows(actual_df) == sorted_rows(reference_k_means(TABLES[name]))


@pytest.mark.parametrize(("bits", "grid_sample"), [(2, 1), (8, 1_000)])
def test_quantization_grid_does_not_affect_assignments(spark, bits, grid_sample):
    lattice = [
        (n, [n % 5 / 1024, n // 5 % 4 / 1024, -(n % 3) / 1024]) for n in range(120)
    ]
    vectors_df = clustering.to_fixed_point(
        make_embeddings_df(spark, lattice), dimensions=3
    )
    result = clustering.cluster_vectors(
        vectors_df, clusters=5, rounds=3, bits=bits, grid_sample=grid_sample
    )
    assert sorted_rows(result.assignments) == sorted_rows(
        [row[:3] for row in reference_k_means(lattice, 3, 5, 3)]
    )
    assert sum(size for (size,) in collect_rows(result.clusters.select("size"))) == 120


def test_bounds_contain_exact_distances_and_prune_candidates(spark):
    vectors_df = clustering.to_fixed_point(make_embeddings_df(spark, make_blobs(400)))
    vectors = np.array([vector for _, vector in sorted(collect_rows(vectors_df))])
    grid = va_file.fit_grid(
        vectors[:100], vectors.min().item(), vectors.max().item(), bits=4
    )
    (batch,) = (
        va_file.write_approximations(vectors_df, grid)
        .toArrow()
        .sort_by("vec_id")
        .combine_chunks()
        .to_batches()
    )
    block = va_file.ApproximationBlock(batch[7:], grid)
    lookup = va_file.CentroidLookupTables(grid, vectors[:8])

    exact_distances = ((vectors[7:, None] - vectors[:8]) ** 2).sum(axis=2)
    lower_bounds, upper_bounds = lookup.intervals(block)
    assert len(batch["cells"][0].as_py()) == 64 * 4 // 8
    assert (lower_bounds <= exact_distances).all() and (
        exact_distances <= upper_bounds
    ).all()
    assert (lookup.candidates(block).sum(axis=1) == 1).mean() > 0.95


def test_raises_on_distance_overflow(spark):
    vectors_df = clustering.to_fixed_point(
        make_embeddings_df(spark, [(1, [0.0] * 64), (2, [3e38] * 64)])
    )
    with pytest.raises(ValueError, match="64 bits"):
        clustering.cluster_vectors(vectors_df)


def test_assigns_new_vectors_to_nearest_stored_centroid(spark):
    def make_vectors_df(rows: list[tuple], dimensions: int = 64):
        return clustering.to_fixed_point(make_embeddings_df(spark, rows), dimensions)

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), cluster_id)
            for cluster_id, centroid in stored_centroids
        )

    # The duplicate vectors are equidistant from clusters 9 and 4; cluster 2 is outside the data range.
    stored_centroids = [
        (9, [127] * 64),
        (4, [129] * 64),
        (2, [-(10**7)] * 64),
        (30, [-300, 300] * 32),
    ]
    clusters_df = feed.make_df(
        spark, "cluster int, centroid array<long>", stored_centroids
    )
    new_vectors_df = make_vectors_df(TABLES["odd"] + TABLES["a third are copies"])
    expected = [
        (vec_id, *find_nearest_centroid(vector)[::-1])
        for vec_id, vector in collect_rows(new_vectors_df)
    ]
    assert sorted_rows(
        clustering.assign_vectors(new_vectors_df, clusters_df, grid_sample=20)
    ) == sorted_rows(expected)
    assert clustering.assign_vectors(make_vectors_df([]), clusters_df).count() == 0
    with pytest.raises(ValueError, match="must be a cluster"):
        clustering.assign_vectors(new_vectors_df, clusters_df.limit(0))
    with pytest.raises(ValueError, match="components"):
        clustering.assign_vectors(make_vectors_df(make_blobs(5, 3), 3), clusters_df)
