"""Language models for two classes, with Kneser-Ney smoothing and shared backoff counts.

At every order, each class discounts its count n(u, w) of token w after context u, and passes the
freed mass to a shared model of the counts s(u, w) discounted from both classes. The shared model
discounts again, and backs off to the class's next lower order:

    P(w | u)      = (n(u, w) - d(u, w) + freed(u) * shared(w | u)) / n(u, *)
    shared(w | u) = (max(s(u, w) - D, 0) + freed(u) * lower(w)) / s(u, *)

The discount d is the absolute discount D, plus ``TOLERANCE`` times the count expected at the other
class's rate, capped at the count itself. An n-gram that is rare, or about equally frequent in both
classes, is therefore predicted from the shared counts alone and is equally likely under both.
Otherwise, a random difference in the classes' language mix would outweigh any real signal.
Pairs with a total count of at most D contribute no probability of their own, and need not be stored.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.texts import combine
from broadsheet.operators.joins import join_null_safe
from broadsheet.session import scratch_space, materialize_to_parquet

DISCOUNT = 3
TOLERANCE = 3
LABELS = (0, 1)


class ModelArrays(NamedTuple):
    """Both models as arrays aligned with ``pairs`` or ``contexts``, with one column per class.

    Each value array ends with an extra row for unseen keys.
    """

    pairs: np.ndarray
    pair_chances: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


class ModelTables(NamedTuple):
    """Both models as materialized tables, with the columns ``p0`` and ``p1``.

    ``pairs`` holds the discounted probability of a ``token`` given a ``context``, and ``contexts`` holds
    the backoff weight of each ``context``.
    """

    pairs: DataFrame
    contexts: DataFrame


def fit_model_tables(counts: DataFrame, discount: float = DISCOUNT) -> ModelTables:
    """Fit both models from one row per ``context`` and ``token``, with class counts ``n0`` and ``n1``.

    Both keys are 64-bit, and several n-gram orders can share the table if their contexts differ.
    ``counts`` is scanned several times, and can be of any size.
    """
    if discount < 1:
        raise ValueError("discount must be at least 1")
    n, total, discounts, class_probs, freed_mass = (
        [F.col(f"{prefix}{c}") for c in LABELS] for prefix in ("n", "t", "g", "o", "f")
    )
    is_stored = n[0] + n[1] > discount
    shared_count = discounts[0] + discounts[1] - discount
    context_totals = counts.groupBy("context").agg(
        *(F.sum(n[c]).alias(f"t{c}") for c in LABELS), F.max(is_stored).alias("any")
    )
    pairs = join_null_safe(
        counts.filter(is_stored), context_totals.filter("any"), ["context"]
    )
    expected_counts = [total[c] * (n[1 - c] + 1) / (total[1 - c] + 1) for c in LABELS]
    pairs = pairs.withColumns(
        {
            f"g{c}": F.least(n[c], discount + TOLERANCE * expected_counts[c])
            for c in LABELS
        }
    )
    pairs = pairs.withColumns(
        {
            f"o{c}": (n[c] - discounts[c]) / F.greatest(total[c], F.lit(1))
            for c in LABELS
        }
    )
    with scratch_space(counts.sparkSession) as materialize:
        pairs = materialize(
            pairs.select(
                "context", "token", *total, *class_probs, shared_count.alias("left")
            )
        )
        contexts = pairs.groupBy("context", *total).agg(
            *((1 - F.sum(class_probs[c])).alias(f"f{c}") for c in LABELS),
            F.sum("left").alias("all_left"),
        )
        shared_total = freed_mass[0] * total[0] + freed_mass[1] * total[1]
        contexts = materialize(
            contexts.select(
                "context", *freed_mass, "all_left", shared_total.alias("pool")
            )
        )
        pair_probs = (
            (class_probs[c] + freed_mass[c] * F.col("left") / F.col("pool")).alias(
                f"p{c}"
            )
            for c in LABELS
        )
        backoffs = (
            (freed_mass[c] * (1 - F.col("all_left") / F.col("pool"))).alias(f"p{c}")
            for c in LABELS
        )
        return ModelTables(
            materialize_to_parquet(
                join_null_safe(pairs, contexts, ["context"]).select(
                    "context", "token", *pair_probs
                )
            ),
            materialize_to_parquet(contexts.select("context", *backoffs)),
        )


def collect_model_arrays(tables: ModelTables) -> ModelArrays:
    """Collect the models to the driver. Use only for tables known to be small."""
    pair_table = tables.pairs.toArrow()
    context_table = tables.contexts.toArrow().sort_by("context")
    pair_probs, backoffs = (
        np.column_stack([t[f"p{c}"].to_numpy() for c in LABELS])
        for t in (pair_table, context_table)
    )
    pairs = _pair_keys(pair_table["context"].to_numpy(), pair_table["token"].to_numpy())
    order = np.argsort(pairs)
    contexts = context_table["context"].to_numpy()
    return ModelArrays(
        pairs[order],
        np.vstack([pair_probs[order], [0, 0]]),
        contexts,
        np.vstack([backoffs, [1, 1]]),
    )


def fit_model_arrays(counts: DataFrame, discount: float = DISCOUNT) -> ModelArrays:
    """Run ``fit_model_tables`` and collect the result as arrays. Use only when ``counts`` is known to be small."""
    return collect_model_arrays(fit_model_tables(counts, discount))


def with_token_probabilities(
    df: DataFrame,
    tables: ModelTables,
    context: Column,
    token: Column,
    lower_order_probs: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add the per-class array ``output_col``, like ``compute_token_probabilities`` but using joins for models of any size."""
    pairs = tables.pairs.toDF("_context", "_token", "_own0", "_own1")
    contexts = tables.contexts.toDF("_context", "_backoff0", "_backoff1")
    joined_df = join_null_safe(
        df.withColumns({"_context": context, "_token": token}),
        pairs,
        ["_context", "_token"],
        "left",
    )
    pair_probs = [F.coalesce(f"_own{c}", F.lit(0.0)) for c in LABELS]
    probs = F.array(
        *(
            pair_probs[c]
            + F.coalesce(f"_backoff{c}", F.lit(1.0)) * lower_order_probs[c]
            for c in LABELS
        )
    )
    return join_null_safe(joined_df, contexts, ["_context"], "left").select(
        *df.columns, probs.alias(output_col)
    )


def _pair_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return combine(contexts.view(np.uint64), tokens.view(np.uint64))


def _find(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    encoded = pa.array(query_keys).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy()
    # Look up keys in sorted order for better cache locality on large models.
    order = np.argsort(distinct_keys)
    indices = np.empty(len(distinct_keys), np.int64)
    indices[order] = np.searchsorted(sorted_keys, distinct_keys[order])
    is_found = indices < len(sorted_keys)
    is_found[is_found] = sorted_keys[indices[is_found]] == distinct_keys[is_found]
    return np.where(is_found, indices, len(sorted_keys))[encoded.indices.to_numpy()]


def compute_token_probabilities(
    models: ModelArrays,
    contexts: np.ndarray,
    tokens: np.ndarray,
    lower_order_probs: np.ndarray | float,
) -> np.ndarray:
    """Compute P(token | context), interpolated with ``lower_order_probs``, with one column per class."""
    pair_probs = models.pair_chances.take(
        _find(models.pairs, _pair_keys(contexts, tokens)), axis=0
    )
    return (
        pair_probs
        + models.backoffs.take(_find(models.contexts, contexts), axis=0)
        * lower_order_probs
    )
