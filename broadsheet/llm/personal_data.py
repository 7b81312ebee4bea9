"""Detect and redact personal data (PII) using weak supervision (based on Ratner et al., 2016).

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Expectation-maximisation
(EM) estimates each labeler's accuracy from the counts of all vote combinations. The resulting soft
labels train a span classifier that uses only the span's shape and surrounding words, not the votes.
This lets it learn cues that are in no word list and detect spans that every labeler missed.
Base entity spans are always accepted. All others are scored by summing the vote and classifier log-odds.

Edge cases: null and empty texts have no spans, and a null text stays null when redacted. Texts are
scanned in full regardless of length. Duplicate rows and rows with a null ``doc_id`` are preserved.
Empty input produces an empty result.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from broadsheet.llm.logistic import NUM_HASH_BUCKETS, fit_sparse_logistic, sigmoid
from broadsheet.llm.span_labelers import (
    BASE_ENTITY_TYPES,
    ENTITY_TYPES,
    LABELERS,
    Candidate,
    candidates,
)
from broadsheet.llm.texts import make_text_udf
from broadsheet.session import scratch_space

# Prior on labeler accuracy, as pseudo-counts: 16 correct votes out of 20.
PRIOR_RIGHT, PRIOR_VOTES = 16.0, 20.0
MAX_EM_STEPS = 500
L2_PENALTY = 1.0
THRESHOLD = 0.6

# A candidate with no votes is probably not PII, so it is used as a negative example with this sample weight.
ABSTAIN_WEIGHT = 0.1

# False negatives cost more than false positives, so cap how far the classifier can lower the votes' log-odds.
MAX_UNCERTAINTY = 0.25

SPANS_SCHEMA = "array<struct<kind string, start long, end long, base boolean>>"
EXAMPLES_SCHEMA = "array<struct<kind int, votes array<int>, features array<long>>>"


class SpanModel(NamedTuple):
    """Estimated accuracies keyed by (labeler, vote), and classifier weights keyed by hash bucket."""

    reliabilities: dict[tuple[str, int], float]
    weights: dict[int, float]

    def log_odds(self, votes: Sequence[int]) -> float:
        """Return the votes' log-odds. Only conflicts lower an accuracy, so a single vote is floored at the prior."""
        active_votes = [
            (vote, self.reliabilities[labeler, vote])
            for labeler, vote in zip(LABELERS, votes)
            if vote
        ]
        if len(active_votes) == 1:
            active_votes = [
                (vote, max(accuracy, PRIOR_RIGHT / PRIOR_VOTES))
                for vote, accuracy in active_votes
            ]
        return sum(
            vote * math.log(accuracy / (1 - accuracy))
            for vote, accuracy in active_votes
        )

    def chance(self, candidate: Candidate) -> float:
        """Return the probability that a candidate is personal data."""
        classifier_logit = sum(
            self.weights.get(feature % NUM_HASH_BUCKETS, 0.0)
            for feature in candidate.features
        )
        return sigmoid(
            self.log_odds(candidate.votes) + max(classifier_logit, -MAX_UNCERTAINTY)
        )


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's probability of being personal data using EM.

    Assumes independent labeler errors, uninformative abstentions and equal class priors.
    Accuracies are clipped so that no labeler is rated worse than random.
    """
    accuracies = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    # Ignore rows with a single vote: it cannot be compared with another and would only slow convergence.
    overlap_counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(MAX_EM_STEPS):
        posteriors = sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        n_correct = (overlap_counts * posteriors) @ (votes > 0) + (
            overlap_counts * (1 - posteriors)
        ) @ (votes < 0)
        updated = np.clip(
            (n_correct + PRIOR_RIGHT) / (overlap_counts @ (votes != 0) + PRIOR_VOTES),
            0.5,
            0.995,
        )
        max_delta = np.abs(updated - accuracies).max()
        accuracies = updated
        if max_delta < 1e-9:
            break
    return accuracies, posteriors


def _fit_label_model(vote_counts: Sequence[Row]) -> SpanModel:
    """Fit a label model with no classifier weights from the ``count`` of each ``votes`` combination."""
    votes = np.array([row.votes for row in vote_counts], int).reshape(-1, len(LABELERS))
    counts = np.array([row["count"] for row in vote_counts], float)
    # A labeler's positive and negative votes use different lists. Fit them separately so that
    # a noisy list does not penalise the other.
    accuracies, _ = estimate_labeler_accuracies(
        np.hstack([votes.clip(min=0), votes.clip(max=0)]), counts
    )
    labeler_votes = [(labeler, vote) for vote in (1, -1) for labeler in LABELERS]
    return SpanModel(dict(zip(labeler_votes, accuracies.tolist())), {})


def fit_span_model(documents: DataFrame) -> SpanModel:
    """Fit a span model on all candidate spans in ``documents``. No labels are required.

    Candidates are deduplicated so that copies and boilerplate do not bias the model. Labeler accuracies
    are estimated from all of them. The classifier is fitted in Spark and excludes base entity spans,
    which are always accepted. Feature hashing bounds the size of the model sent to each task.
    """

    def extract_examples(texts: pa.Array) -> list[list[tuple]]:
        return [
            [(span.kind, span.votes, span.features) for span in spans]
            for spans in candidates(texts)
        ]

    spark = documents.sparkSession
    nested_df = documents.select(
        make_text_udf(extract_examples, EXAMPLES_SCHEMA)("text").alias("examples")
    )
    with scratch_space(spark) as materialize:
        examples_df = materialize(
            nested_df.select(F.inline_outer("examples")).dropna().distinct()
        )
        vote_counts = sorted(examples_df.groupBy("kind", "votes").count().collect())
        model = _fit_label_model(vote_counts)
        soft_labels = [
            (
                (votes, float(sigmoid(model.log_odds(votes))), 1.0)
                if any(votes)
                else (votes, 0.0, ABSTAIN_WEIGHT)
            )
            for votes in map(list, {tuple(row.votes) for row in vote_counts})
        ]
        labels_df = spark.createDataFrame(
            soft_labels, "votes array<int>, target double, count double"
        )
        training_df = examples_df.filter(F.col("kind") >= len(BASE_ENTITY_TYPES)).join(
            F.broadcast(labels_df), "votes"
        )
        return model._replace(
            weights=fit_sparse_logistic(materialize(training_df), L2_PENALTY)
        )


def _find_accepted_spans(
    texts: pa.Array, model: SpanModel, threshold: float
) -> list[list[Candidate]]:
    return [
        [
            span
            for span in spans
            if span.kind < len(BASE_ENTITY_TYPES) or model.chance(span) > threshold
        ]
        for spans in candidates(texts)
    ]


def find_personal_data(
    documents: DataFrame, model: SpanModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (ordered by kind, then start) with end-exclusive code point offsets."""

    def detect_spans(texts: pa.Array) -> list[list[tuple]]:
        return [
            [
                (
                    ENTITY_TYPES[span.kind].name,
                    span.start,
                    span.end,
                    span.kind < len(BASE_ENTITY_TYPES),
                )
                for span in spans
            ]
            for spans in _find_accepted_spans(texts, model, threshold)
        ]

    return documents.select(
        "doc_id", make_text_udf(detect_spans, SPANS_SCHEMA)("text").alias("spans")
    )


def redact_text(
    text_col: str, model: SpanModel, threshold: float = THRESHOLD
) -> Column:
    """Replace each span in ``text_col`` with a placeholder such as ``[EMAIL]``. Overlapping spans are merged."""

    def replace_spans(original: str, spans: list[Candidate]) -> str | None:
        parts, last_end = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= last_end:
                parts += [
                    original[last_end : span.start],
                    f"[{ENTITY_TYPES[span.kind].name.upper()}]",
                ]
            last_end = max(last_end, span.end)
        return "".join(parts) + original[last_end:]

    def redact_batch(texts: pa.Array) -> list[str | None]:
        spans_by_row = _find_accepted_spans(texts, model, threshold)
        return [
            replace_spans(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(spans_by_row)
        ]

    return F.coalesce(make_text_udf(redact_batch, "string")(text_col), F.col(text_col))


def redact_personal_data(
    documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Fit a span model on ``documents`` and use it to redact ``text``, preserving all rows and columns."""
    return documents.withColumn(
        "text", redact_text("text", fit_span_model(documents), threshold)
    )
