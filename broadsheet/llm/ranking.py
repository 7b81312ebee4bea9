"""Quality scoring learned from preference pairs with a Bradley-Terry model (Bradley and Terry, 1952).

The probability that one document is preferred to another is the logistic function of the difference
of their strengths, and strength is linear in the text features. The weights are therefore fitted by
logistic regression, without an intercept, on the pairwise feature differences. Pairs determine
strengths only up to a constant, so a corpus-wide strength quantile sets the reference point.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.labelled import sample_labels
from broadsheet.llm.logistic import fit_logistic
from broadsheet.llm.measures import TEXT_METRICS, compute_text_metrics
from broadsheet.session import materialize_to_parquet

MAX_PER_CLASS = 20_000
MAX_PAIRS = 60_000
NUM_DRAWS = 16
CUTOFF = 0.3

# Features are piecewise linear, with a knot at each of these quantiles of the paired documents.
KNOT_QUANTILES = (0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98)
QUANTILE_STEPS = 1000
QUANTILE_ACCURACY = 20_000


class Ranker(NamedTuple):
    """A linear model over ramp functions. Each rises from 0 to 1 as one feature goes from ``lows`` to ``highs``."""

    features: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    weights: np.ndarray

    def ramps(self, features: np.ndarray) -> np.ndarray:
        """Evaluate every ramp function for each row of ``features``."""
        return np.clip(
            (features[:, self.features] - self.lows) / (self.highs - self.lows), 0, 1
        )

    def strength(self) -> Column:
        """Return a column expression for the strength of each row from ``extract_features``."""
        terms = [
            F.least(
                F.greatest(
                    (F.col("features")[feature] - low) / (high - low), F.lit(0.0)
                ),
                F.lit(1.0),
            )
            * weight
            for feature, low, high, weight in zip(*(column.tolist() for column in self))
        ]
        return F.aggregate(
            F.array(F.lit(0.0), *terms), F.lit(0.0), lambda acc, term: acc + term
        )


def extract_features(documents: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``features``: log word count and per-word rates of the other metrics."""
    metrics = documents.select(
        "doc_id", compute_text_metrics("text").alias("measures")
    ).select("doc_id", "measures.*")
    rates = [
        F.col(name) / F.greatest("n_words", F.lit(1))
        for name in TEXT_METRICS
        if name != "n_words"
    ]
    return materialize_to_parquet(
        metrics.select("doc_id", F.array(F.log1p("n_words"), *rates).alias("features"))
    )


def build_preference_pairs(sample: DataFrame, num_draws: int = NUM_DRAWS) -> DataFrame:
    """Build preference pairs (``winner``, ``loser``) from documents labelled 1 and 0.

    Each of the ``num_draws`` draws hashes the documents into as many buckets as the minority class has
    members. A bucket with both labels yields one pair, with each document again chosen by hash.
    """
    num_buckets = min(
        sample.agg(*(F.count_if(F.col("label") == label) for label in (0, 1))).first()
    )
    replicated = sample.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(num_draws)))
    )
    draw_hash = F.xxhash64("draw", "doc_id")
    winner, loser = (
        F.min_by("doc_id", F.when(F.col("label") == label, draw_hash))
        for label in (1, 0)
    )
    buckets = replicated.groupBy("draw", F.pmod(draw_hash, F.lit(max(num_buckets, 1))))
    return (
        buckets.agg(winner.alias("winner"), loser.alias("loser"))
        .select("winner", "loser")
        .dropna()
    )


def fit_ranker(
    doc_features: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` (``winner``, ``loser``) pairs, sampled by hash.

    Pairs that reference an unknown document are ignored. With no pairs, all strengths are 0.
    """
    sampled_pairs = (
        pairs.select("winner", "loser")
        .dropna()
        .orderBy(F.xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    pair_table = sampled_pairs.toArrow()
    paired_docs = doc_features.sparkSession.createDataFrame(
        pair_table, sampled_pairs.schema
    )
    paired_docs = paired_docs.select(
        F.explode(F.array("winner", "loser")).alias("doc_id")
    )
    matched = doc_features.join(F.broadcast(paired_docs), "doc_id", "left_semi")
    feature_table = (
        matched.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    known_ids = feature_table["doc_id"].to_numpy()
    features = np.array(feature_table["features"].to_numpy().tolist()).reshape(
        len(known_ids), len(TEXT_METRICS)
    )
    id_pairs = np.column_stack(
        [pair_table["winner"].to_numpy(), pair_table["loser"].to_numpy()]
    )
    winners, losers = np.searchsorted(
        known_ids, id_pairs[np.isin(id_pairs, known_ids).all(axis=1)]
    ).T

    ramps = []
    for feature, values in enumerate(features.T if len(known_ids) else []):
        knots = np.unique(np.quantile(values, (0, *KNOT_QUANTILES, 1)).round(9))
        ramps += [(feature, low, high) for low, high in zip(knots, knots[1:])]
    if not ramps:
        return Ranker(np.zeros(0, int), *np.zeros((3, 0)))
    ranker = Ranker(*map(np.array, zip(*ramps)), np.zeros(len(ramps)))
    ramp_values = ranker.ramps(features)
    return ranker._replace(
        weights=fit_logistic(
            ramp_values[winners] - ramp_values[losers], np.ones(len(winners))
        )
    )


def compute_strength_quantiles(
    ranked: DataFrame, probabilities: list[float]
) -> list[float]:
    """Return approximate quantiles of ``strength`` from a mergeable sketch, or an empty list for empty input."""
    return ranked.approxQuantile("strength", probabilities, 1 / QUANTILE_ACCURACY)


def find_best_threshold(ranked: DataFrame, sample: DataFrame) -> float:
    """Return the corpus-wide strength quantile with the lowest classification error on a bounded labelled sample.

    The sample's ``weight`` column is the number of labelled documents that each row represents.
    """
    candidates = compute_strength_quantiles(
        ranked, np.linspace(0, 1, QUANTILE_STEPS + 1).tolist()
    )
    labelled = ranked.join(F.broadcast(sample), "doc_id").groupBy(
        "doc_id", "label", "weight"
    )
    table = labelled.agg(F.min("strength").alias("strength")).toArrow()
    if not len(table):
        return min(candidates, default=0.0)
    strengths, labels, weights = (
        table[name].to_numpy() for name in ("strength", "label", "weight")
    )
    errors = np.array(
        [weights[(strengths >= candidate) != labels].sum() for candidate in candidates]
    )
    best_indices = np.flatnonzero(np.isclose(errors, errors.min()))
    return candidates[best_indices[len(best_indices) // 2]]


def _with_score(ranked: DataFrame, threshold: float, cutoff: float) -> DataFrame:
    """Add a ``kept`` flag and a ``score`` from 0 to 1 that reaches ``cutoff`` exactly at the threshold."""
    odds = (
        F.exp(F.least(F.lit(threshold) - F.col("strength"), F.lit(700.0)))
        * (1 - cutoff)
        / cutoff
    )
    meets_threshold = F.col("strength") >= threshold
    score = F.when(
        meets_threshold, F.greatest(1 / (1 + odds), F.lit(cutoff))
    ).otherwise(F.least(1 / (1 + odds), F.lit(math.nextafter(cutoff, 0))))
    return ranked.withColumns({"score": score, "kept": meets_threshold})


def rank_by_preferences(
    documents: DataFrame,
    pairs: DataFrame,
    drop_share: float,
    max_pairs: int = MAX_PAIRS,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength`` and ``score``, with ``kept`` false for the bottom ``drop_share``.

    Documents that tie with the threshold are kept. Edge cases are handled as in ``rank_by_labels``.
    """
    doc_features = extract_features(documents)
    ranked = doc_features.select(
        "doc_id",
        fit_ranker(doc_features, pairs, max_pairs).strength().alias("strength"),
    )
    return _with_score(
        ranked,
        min(compute_strength_quantiles(ranked, [drop_share]), default=0.0),
        cutoff,
    )


def rank_by_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = MAX_PER_CLASS,
    max_pairs: int = MAX_PAIRS,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Rank as in ``rank_by_preferences``, deriving the pairs and threshold from ``labels`` (``doc_id``, ``label``).

    Training uses at most ``max_per_class`` documents per label. Null and empty texts are scored as
    having no words, and long texts are never truncated. Duplicate rows and rows with a null
    ``doc_id`` are each scored. If either class has no documents, all strengths tie and every row is
    kept. Empty input returns an empty result.
    """
    doc_features = extract_features(documents)
    sample = materialize_to_parquet(sample_labels(labels, doc_features, max_per_class))
    ranker = fit_ranker(doc_features, build_preference_pairs(sample), max_pairs)
    ranked = materialize_to_parquet(
        doc_features.select("doc_id", ranker.strength().alias("strength"))
    )
    label_counts, sample_counts = (
        df.agg(*(F.count_if(F.col("label") == label) for label in (0, 1))).first()
        for df in (labels, sample)
    )
    weights = F.lit(
        [total / max(sampled, 1) for total, sampled in zip(label_counts, sample_counts)]
    )
    return _with_score(
        ranked,
        find_best_threshold(
            ranked, sample.withColumn("weight", weights[F.col("label")])
        ),
        cutoff,
    )
