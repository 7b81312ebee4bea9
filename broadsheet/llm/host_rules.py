"""Host-level quality filtering.

Rules are evaluated on every document, and failures are aggregated by host. Each host's failure rate
is shrunk towards the global rate with an empirical beta prior, so that a small host is not rejected
for a few bad pages. The host results are then joined back to the documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.measures import compute_text_metrics
from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.session import materialize_to_parquet

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for documents, in words and percent, and for a host's smoothed failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether a document is too short or too repetitive."""
        num_words = F.col("n_words")
        return (num_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * num_words
        )

    def failed(self) -> Column:
        """Return whether a document fails a base rule, or has too many symbols or duplicate lines."""
        too_many_symbols = 100 * F.col("n_symbols") > self.max_symbol_percent * F.col(
            "n_words"
        )
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_dup_line_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on failure rates to the per-host ``documents`` and ``failures`` counts.

    Uses the method of moments for groups of unequal size (Kleinman, 1973). Only variance beyond
    sampling noise counts, so hosts with similar rates give a strong prior.
    """
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    totals = host_counts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(failures**2 / size),
        F.sum(size**2),
    )
    num_hosts, num_documents, num_failures, sum_squares, sum_squared_sizes = (
        totals.first()
    )
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    mean = ((num_failures or 0) + 0.5) / ((num_documents or 0) + 1)
    denominator = (
        num_documents - sum_squared_sizes / num_documents - (num_hosts - 1)
        if num_hosts
        else 0
    )
    if denominator <= 0:
        return mean * min_strength, (1 - mean) * min_strength
    chi_squared = (sum_squares - num_failures**2 / num_documents) / (mean * (1 - mean))
    correlation = (chi_squared - (num_hosts - 1)) / denominator
    strength = (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute the smoothed ``host_failure_rate`` of each ``host`` and whether the host passes.

    Documents without a host are unrelated to each other, so null hosts are not evaluated.
    """
    with_host_df = rule_results.filter(F.col("host").isNotNull())
    host_counts = materialize_to_parquet(
        with_host_df.groupBy("host").agg(
            F.count("*").alias("documents"), F.count_if("failed").alias("failures")
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_counts.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate <= max_failure_rate).alias("host_passed"),
    )


def apply_host_rules(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, text metrics, failure flags, host result and ``kept`` flag.

    A document is kept if it passes every rule and its host passes. Null and empty texts fail as
    too short. A document with a null host is evaluated on its own. Duplicate rows are each counted
    and returned, as are rows with a null ``doc_id``. Empty input gives an empty result.
    """
    host = F.col(host) if isinstance(host, str) else host
    metrics_df = documents.select(
        "doc_id", host.alias("host"), compute_text_metrics("text").alias("measures")
    )
    failure_flags = {"base_failed": rules.base_failed(), "failed": rules.failed()}
    rule_results = materialize_to_parquet(
        metrics_df.select("doc_id", "host", "measures.*").withColumns(failure_flags)
    )
    host_results = broadcast_if_small(
        evaluate_hosts(rule_results, rules.max_host_failure_rate)
    )
    is_kept = ~F.col("failed") & F.coalesce("host_passed", F.lit(True))
    return join_null_safe(rule_results, host_results, ["host"], "left").withColumn(
        "kept", is_kept
    )
