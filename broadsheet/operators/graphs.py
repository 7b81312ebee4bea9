"""Connected components and PageRank implemented with joins and aggregations."""

from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from broadsheet.operators.joins import join_null_safe
from broadsheet.session import checkpoint, scratch_space, materialize_to_parquet

MAX_ITERATIONS = 200
ITERATION_HISTORY_SIZE = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its connected ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration rehashes the nodes,
    merges every node into the lowest-ordered of itself and its neighbors, and drops self-loops.
    The graph shrinks by a constant factor each time, so even a long chain needs only a logarithmic
    number of progressively cheaper iterations. Each component is labeled with one of its nodes.

    Intermediate results are written to tables because checkpoints would inherit size estimates
    that multiply with every join.
    """
    with scratch_space(edges.sparkSession) as materialize:
        label_mappings = []
        edges = materialize(_simplify_edges(edges))
        for iteration in count():
            label_mappings.append(
                materialize(_choose_representatives(edges, iteration))
            )
            edges = materialize(
                _simplify_edges(
                    _relabel(
                        _relabel(edges, "a", label_mappings[-1]),
                        "b",
                        label_mappings[-1],
                    )
                )
            )
            if edges.isEmpty():
                break
        components = label_mappings.pop()
        while label_mappings:
            components = _compose_labels(label_mappings.pop(), components)
        return materialize_to_parquet(components)


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into in this iteration."""
    bidirectional_edges = F.inline(
        F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
        )
    )
    # Callers link each group to its smallest member, so natural order resolves most groups in the first iteration.
    neighbor_priority = (
        F.col("other") if iteration == 0 else F.xxhash64("other", F.lit(iteration))
    )
    node_priority = (
        F.col("node") if iteration == 0 else F.xxhash64("node", F.lit(iteration))
    )
    candidates = edges.select(bidirectional_edges).select(
        "node",
        F.when(neighbor_priority < node_priority, F.col("other"))
        .otherwise(F.col("node"))
        .alias("choice"),
        F.least(neighbor_priority, node_priority).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("choice", "priority").alias("component")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel(edges: DataFrame, endpoint: str, label_mapping: DataFrame) -> DataFrame:
    labels = label_mapping.withColumnRenamed("node", endpoint)
    return (
        join_null_safe(edges, labels, [endpoint])
        .drop(endpoint)
        .withColumnRenamed("component", endpoint)
    )


def _compose_labels(earlier_labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Update ``earlier_labels`` with the component merges from later iterations."""
    final_labels = later_labels.select(
        F.col("node").alias("component"), F.col("component").alias("final")
    )
    joined_df = join_null_safe(earlier_labels, final_labels, ["component"], "left")
    return joined_df.select("node", F.coalesce("final", "component").alias("component"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in the edge list (``src``, ``dst``, ``weight``).

    A node distributes its score over its outgoing edges in proportion to their weight, or uniformly
    over all nodes if it has none. The scores are the solution of ``mass = 1 + damping * inflow``,
    normalized to sum to 1.

    Each iteration joins the masses to the edges and sums the inflows. Plain fixed-point iteration
    would take on the order of a hundred iterations, so Anderson acceleration (Anderson, 1965) is
    used: each node stores its recent results and residuals, and the next iteration starts from the
    linear combination that minimizes the residual. Only sums are collected to the driver.

    Raises ``RuntimeError`` if the scores do not converge within ``max_iterations``. ``edges`` must
    have one row per pair and is read three times, so checkpoint it if it is expensive to compute.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transition_weight = (damping * F.col("weight") / F.col("total")).alias("share")
    transitions = checkpoint(
        join_null_safe(edges, out_weights, ["src"]).select(
            "src", "dst", transition_weight
        )
    )
    empty_array = F.array().cast("array<double>")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    nodes = checkpoint(
        nodes.withColumns(
            {"mass": F.lit(1.0), "results": empty_array, "moves": empty_array}
        )
    )
    with scratch_space(edges.sparkSession) as materialize:
        return checkpoint(
            _iterate_pagerank(
                nodes,
                transitions,
                materialize,
                tolerance * (1 - damping),
                max_iterations,
            )
        )


def _iterate_pagerank(
    nodes: DataFrame,
    transitions: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    gram_matrix = np.zeros((0, 0))
    for _ in range(max_iterations):
        contributions = join_null_safe(
            transitions, nodes.select(F.col("node").alias("src"), "mass"), ["src"]
        )
        inflows = contributions.groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("mass") * F.col("share")).alias("inflow")
        )
        new_mass = 1 + F.coalesce("inflow", F.lit(0.0))
        history_size = min(len(gram_matrix) + 1, ITERATION_HISTORY_SIZE)
        updated_nodes = nodes.join(inflows, "node", "left").select(
            "node",
            F.slice(F.array_prepend("results", new_mass), 1, history_size).alias(
                "results"
            ),
            F.slice(
                F.array_prepend("moves", new_mass - F.col("mass")), 1, history_size
            ).alias("moves"),
        )
        residuals, results = F.col("moves"), F.col("results")
        observation = Observation()
        metric_exprs = [
            F.sum(results[0]).alias("mass"),
            F.sum(F.abs(residuals[0])).alias("moved"),
            *(
                F.sum(residuals[0] * residuals[lag]).alias(str(lag))
                for lag in range(history_size)
            ),
        ]
        updated_nodes, metrics = (
            materialize(updated_nodes.observe(observation, *metric_exprs)),
            observation.get,
        )
        if not metrics["mass"] or metrics["moved"] < tolerance * metrics["mass"]:
            return updated_nodes.select(
                "node", (results[0] / (metrics["mass"] or 1)).alias("score")
            )
        gram_matrix = np.pad(
            gram_matrix[: history_size - 1, : history_size - 1], (1, 0)
        )
        gram_matrix[0] = gram_matrix[:, 0] = [
            metrics[str(lag)] for lag in range(history_size)
        ]
        nodes = updated_nodes.withColumn(
            "mass",
            sum(
                results[lag] * w
                for lag, w in enumerate(_solve_mixing_weights(gram_matrix))
            ),
        )
    raise RuntimeError(f"PageRank did not converge in {max_iterations} passes")


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights summing to 1 that minimize the combined residual norm, given the residuals' Gram matrix."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    scaled_matrix = gram_matrix * np.outer(scale, scale) + 1e-13 * np.eye(len(scale))
    weights = scale * np.linalg.solve(scaled_matrix, scale)
    return (weights / weights.sum()).tolist()
