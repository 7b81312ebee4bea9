"""Mix sources to target weights, sampling each to its exact word budget. No Python runs on executors.

Every document gets a pseudorandom hash key. Keys are range-sorted within each source, and distributed
prefix sums of the sizes locate the budget cutoff. A budget above the source's size repeats the
whole source for as many epochs as fit, and truncates the last one.

The plan has one row per source, so applying it shuffles no text.

Edge cases: a null source is treated as a separate source. Null, empty and blank texts have size 0 and
are never sampled. Texts of any length count in full, and only the one at the cutoff is truncated.
Duplicate rows each count; they share a key, and if the cutoff falls on them they split the remaining
words evenly, rounded down. A null ``doc_id`` is hashed like any other. Empty input gives an empty result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.operators.ordering import with_positions
from broadsheet.operators.scans import with_preceding_aggregates, total
from broadsheet.session import materialize_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, with ``default_weight`` for unlisted sources."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    weight_exprs = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*weight_exprs, F.lit(float(default_weight)))
    )


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered_sources = with_positions(sources, [F.col("source").asc_nulls_last()])
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        return numbered_sources.withColumn(
            "weight", F.lit([float(w) for w in weights])[weight_index]
        ).drop("position")

    return assign_weights


def compute_document_sizes(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Compute and materialize each row's ``doc_id``, ``source``, sampling ``key`` and ``size`` in words."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return materialize_to_parquet(
        documents.select(
            "doc_id", "source", _sampling_key(seed).alias("key"), size.alias("size")
        )
    )


def _sampling_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def compute_source_targets(
    document_sizes: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: float = 3.0,
) -> DataFrame:
    """Compute the ``source_size`` and ``target`` word count of each ``source``.

    The fraction ``share`` of all words is allocated to sources by weight. Each is capped at ``max_epochs``
    times its size; the excess is redistributed to the others, again by weight.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    sources = materialize_to_parquet(
        document_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted_sources = weight_fn(sources).withColumn(
        "limit", F.col("source_size") * float(max_epochs)
    )
    total_words, total_weight = weighted_sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Water-filling: sources reach their cap in this order as the level (words per unit of weight) rises.
    # Assuming any prefix is capped gives a lower bound on the level for the rest, so the maximum is correct.
    active_sources = weighted_sources.filter(F.col("weight") > 0).withColumn(
        "full_at", F.col("limit") / F.col("weight")
    )
    prefix_sums = with_preceding_aggregates(
        active_sources,
        [],
        ["full_at", "source"],
        given=total("limit"),
        used=total("weight"),
    )
    candidate_levels = (share * (total_words or 0) - F.col("given")) / F.greatest(
        (total_weight or 0) - F.col("used"), "weight"
    )
    level = prefix_sums.agg(F.max(candidate_levels)).first()[0] or 0.0
    return weighted_sources.select(
        "source",
        "source_size",
        F.least("limit", level * F.col("weight")).alias("target"),
    )


def plan_mix(
    document_sizes: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: float = 3.0,
) -> DataFrame:
    """Compute each source's target, number of full ``epochs``, and cutoff for the final partial epoch.

    That epoch includes the documents before ``cut_key`` and the first ``cut_words`` words of the one at that key.
    """
    budget = F.least(
        F.round("target"), F.floor(F.col("source_size") * max_epochs)
    ).cast("long")
    epochs = F.call_function("div", budget, F.greatest("source_size", F.lit(1)))
    budgets = broadcast_if_small(
        compute_source_targets(
            document_sizes, weight_fn, share, max_epochs
        ).withColumns(
            {"epochs": epochs, "rest": budget - epochs * F.col("source_size")}
        )
    )
    key_totals = document_sizes.groupBy("source", "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("copies")
    )
    prefix_sums = with_preceding_aggregates(
        key_totals, ["source"], ["key"], before=total("words")
    )
    remaining = F.col("rest") - F.col("before")
    cutoffs = join_null_safe(prefix_sums, budgets, ["source"]).filter(
        (remaining >= 0) & (remaining < F.col("words"))
    )
    cutoffs = cutoffs.select(
        "source",
        F.col("key").alias("cut_key"),
        F.call_function("div", remaining, F.col("copies")).alias("cut_words"),
    )
    return broadcast_if_small(
        join_null_safe(budgets.drop("rest"), cutoffs, ["source"], "left")
    )


def count_sampled_words(document_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Count the words sampled from each document across all epochs, in the ``taken`` column."""
    partial_epoch_words = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(
        F.col("key") == F.col("cut_key"), F.col("cut_words")
    )
    sampled_words = F.col("epochs") * F.col("size") + F.coalesce(
        partial_epoch_words, F.lit(0)
    )
    return join_null_safe(document_sizes, plan, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def mix_documents(
    documents: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix, with one row per document and zero-based ``epoch`` that includes it.

    All columns are preserved, except an existing ``epoch`` column. The document at a cutoff is truncated
    after its last word within the budget.
    """
    plan = plan_mix(
        compute_document_sizes(documents, seed), weight_fn, share, max_epochs
    )
    non_blank_df = documents.filter(F.col("text").rlike(WORD_PATTERN)).drop("epoch")
    keyed_df = non_blank_df.select(
        F.struct("*").alias("document"), "source", _sampling_key(seed).alias("key")
    )
    is_at_cutoff = F.col("key") == F.col("cut_key")
    in_partial_epoch = (F.col("key") < F.col("cut_key")) | (
        is_at_cutoff & (F.col("cut_words") > 0)
    )
    num_repeats = (F.col("epochs") + in_partial_epoch.cast("int")).cast("int")
    repeated_df = join_null_safe(keyed_df, plan, ["source"]).select(
        "*", F.posexplode(F.array_repeat(F.lit(True), num_repeats)).alias("epoch", "_")
    )
    word_limit = F.col("cut_words").cast("int")
    truncated_text = F.array_join(
        F.slice(
            F.split("document.text", WORD_END_PATTERN, word_limit + 1), 1, word_limit
        ),
        "",
    )
    text = F.when(
        is_at_cutoff & (F.col("epoch") == F.col("epochs")), truncated_text
    ).otherwise(F.col("document.text"))
    mixed_df = repeated_df.select(
        F.col("document").withField("text", text).alias("document"), "epoch"
    )
    return mixed_df.select("document.*", "epoch")
