"""Logistic regression, fit in memory on a bounded table of counts or in Spark on any number of sparse examples."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_NEWTON_STEPS = 60
MAX_SPARSE_STEPS = 400

# Sparse features are hashed into this many buckets, which bounds model size regardless of training set size.
NUM_HASH_BUCKETS = 1 << 19


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray | None = None,
    l2_penalty: float = 1.0,
) -> np.ndarray:
    """Return the weights that minimise the L2-regularised logistic loss, using damped Newton steps.

    ``targets`` are probabilities, and ``counts`` gives the frequency of each example. There is no
    intercept unless a feature is constant. With no examples, all weights are zero.
    """
    counts = np.ones(len(targets)) if counts is None else counts

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * weights
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def fit_sparse_logistic(
    examples: DataFrame, l2_penalty: float = 1.0
) -> dict[int, float]:
    """Fit a model like ``fit_logistic`` on ``examples`` with hashed ``features``, a ``target`` and a ``count``.

    Each iteration is a distributed pass over all examples. Returns weights keyed by hash modulo ``NUM_HASH_BUCKETS``.
    """
    total_count = examples.agg(F.sum("count")).first()[0]
    if not total_count:
        return {}
    buckets = F.transform(
        "features",
        lambda feature: F.pmod(feature, F.lit(NUM_HASH_BUCKETS)).cast("string"),
    )
    # Spark accepts only 0/1 labels, so emit each example once per label, weighted by that label's probability.
    probs = F.array(1 - F.col("target"), F.col("target"))
    exploded_df = examples.select(
        buckets.alias("slots"), "count", F.posexplode(probs).alias("label", "chance")
    )
    weighted_df = exploded_df.select(
        "slots", "label", (F.col("count") * F.col("chance")).alias("weight")
    )
    # Spark gives constant features zero weight. A dummy row with no features prevents that without biasing the fit.
    dummy_row = [F.array().cast("array<string>"), F.lit(0), F.lit(1.0)]
    weighted_df = weighted_df.filter(F.col("weight") > 0).union(
        examples.sparkSession.range(1, numPartitions=1).select(dummy_row)
    )

    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=NUM_HASH_BUCKETS
    ).fit(weighted_df)
    reg_params = {"regParam": l2_penalty / (total_count + 1), "standardization": False}
    estimator = LogisticRegression(
        weightCol="weight", fitIntercept=False, maxIter=MAX_SPARSE_STEPS, **reg_params
    )
    weights = estimator.fit(vectorizer.transform(weighted_df)).coefficients.toArray()
    return dict(zip(map(int, vectorizer.vocabulary), weights.tolist()))
