"""Tests for the toxicity and quality models. All toxic words and low-quality texts are synthetic."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.llm import kneser_ney, queries, ranking, toxicity
from broadsheet.llm.tables import read_corpus
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    labels,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)


def generate_toxic_text(seed: int, suffixes=("", "s", "ish", "ing")) -> str:
    rng = random.Random(seed)
    words = generate_text(seed).split(" ")
    for _ in range(4):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["grobnax", "zwibble"]) + rng.choice(suffixes),
        )
    return " ".join(words)


def reference_probability(
    counts: list[Counter], label: int, token: object, backoff_prob: float
) -> float:
    """Compute the smoothed probability directly from the per-class token counts for one context."""
    totals = [counter.total() for counter in counts]
    discounts = [
        Counter(
            {
                w: min(
                    n, 3 + 3 * totals[c] * (counts[1 - c][w] + 1) / (totals[1 - c] + 1)
                )
                for w, n in counter.items()
            }
        )
        for c, counter in enumerate(counts)
    ]
    pooled = discounts[0] + discounts[1]
    if pooled:
        backoff_prob = (
            max(pooled[token] - 3, 0)
            + sum(min(n, 3) for n in pooled.values()) * backoff_prob
        ) / pooled.total()
    if not totals[label]:
        return backoff_prob
    return (
        counts[label][token]
        - discounts[label][token]
        + discounts[label].total() * backoff_prob
    ) / totals[label]


def test_smoothed_probabilities_match_reference_and_sum_to_one(spark):
    rng = random.Random(1)
    tokens = np.arange(100, 160)
    counts = {
        context: [
            Counter(100 + int(rng.expovariate(rate)) % 60 for _ in range(n))
            for rate, n in zip((1, 0.2), sizes)
        ]
        for context, sizes in {-3: (900, 200), 4: (0, 40), 5: (2, 1), 6: (0, 0)}.items()
    }
    rows = [
        (context, w, counters[0][w], counters[1][w])
        for context, counters in counts.items()
        for w in counters[0] | counters[1]
    ]
    models = kneser_ney.fit_model_arrays(
        feed.make_df(spark, "context long, token long, n0 long, n1 long", rows)
    )
    for context, counters in counts.items():
        actual = kneser_ney.compute_token_probabilities(
            models, np.full(len(tokens), context), tokens, 1 / 60
        )
        assert actual.sum(axis=0) == pytest.approx([1, 1])
        assert actual == pytest.approx(
            np.array(
                [
                    [reference_probability(counters, c, w, 1 / 60) for c in (0, 1)]
                    for w in tokens
                ]
            )
        )


def reference_log_likelihoods(
    train_rows: list[tuple], texts: list[str]
) -> list[list[float]]:
    def extract_trigrams(text: str) -> list[tuple[str, str, str]]:
        words = re.findall(r"\w+", text.lower())
        stems = ["", "", *(word[:5] for word in words)]
        return list(zip(stems, stems[1:], words))

    bigram_counts, unigram_counts, inflection_counts = (
        defaultdict(lambda: [Counter(), Counter()]) for _ in range(3)
    )
    distinct_trigrams = {
        (*trigram, label)
        for text, label in train_rows
        for trigram in extract_trigrams(text)
    }
    for (prev_stem, word, label), count in Counter(
        entry[1:] for entry in distinct_trigrams
    ).items():
        unigram_counts[None][label][word[:5]] += (
            word[:5] not in bigram_counts[prev_stem][label]
        )
        bigram_counts[prev_stem][label][word[:5]] += count
        inflection_counts[word[:5]][label][word] += 1

    def word_probability(label: int, prev_stem: str, word: str) -> float:
        stem_prob = reference_probability(
            bigram_counts[prev_stem],
            label,
            word[:5],
            reference_probability(unigram_counts[None], label, word[:5], 2**-20),
        )
        return stem_prob * reference_probability(
            inflection_counts[word[:5]], label, word, 2**-20
        )

    return [
        [
            np.mean(
                [
                    np.log(word_probability(label, *trigram[1:]))
                    for trigram in extract_trigrams(text)
                ]
            )
            for label in (1, 0)
        ]
        for text in texts
    ]


def test_toxicity_score_increases_with_reference_log_likelihood_ratio(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_toxic_text(n) if n % 3 == 0 else generate_text(n, 60))
            for n in range(90)
        ],
    )
    labels_df = labels(spark, [(n, int(n % 3 == 0)) for n in range(90)])
    model = toxicity.fit_toxicity(docs_df, labels_df)
    train_rows = collect_rows(
        toxicity._select_training_examples(docs_df, labels_df, 100, 10**6)
        .filter("NOT calibrates")
        .select("text", "label")
    )

    texts = [
        "Zwibbles, GROBNAX!",
        "unheard of",
        f"{generate_text(500, 20)} grobnaxed",
        generate_text(501, 20),
    ]
    actual = np.array(
        sorted(
            collect_rows(
                toxicity.score_toxicity(
                    make_documents_df(spark, enumerate(texts)), model
                )
            )
        )
    )
    expected = np.array(reference_log_likelihoods(train_rows, texts))
    logits = model.intercept + model.slope * np.arcsinh(
        100 * (expected[:, 0] - expected[:, 1])
    )
    assert actual[:, 2:] == pytest.approx(expected) and model.slope > 0
    assert actual[:, 1] == pytest.approx(1 / (1 + np.exp(-logits)))


def test_drops_unseen_toxic_documents_and_inflections_and_keeps_clean_documents(spark):
    train_rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n))
        for n in range(240)
    ]
    toxic_rows = [
        (
            300 + n,
            generate_toxic_text(300 + n, ["ed", "ery"] if n % 2 else [""]).upper(),
        )
        for n in range(20)
    ]
    clean_rows = [(400 + n, generate_text(400 + n)) for n in range(40)]
    docs_df = make_documents_df(
        spark,
        [
            *train_rows,
            *[train_rows[0]] * 30,
            *toxic_rows,
            *clean_rows,
            *make_edge_case_rows(),
        ],
    )
    label_rows = [(n, int(n % 4 == 0)) for n, _ in train_rows] + [
        (None, 1),
        (5, None),
        (999_999, 1),
        (0, 1),
    ]
    model = toxicity.fit_toxicity(docs_df, labels(spark, label_rows))

    scores = collect_rows(
        toxicity.score_toxicity(docs_df, model).select("doc_id", "score")
    )
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (1_000, 1_001, 1_002)] == [0, 0, 0]
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {
        i
        for (i,) in collect_rows(
            filtered_df.select("doc_id").filter("doc_id BETWEEN 300 AND 999")
        )
    } == set(dict(clean_rows))


def test_training_sample_respects_both_size_limits(spark):
    docs_df = make_documents_df(
        spark, [(n, f"text {n:05}") for n in range(100)] + [(100, "x" * 500)]
    )
    labels_df = labels(spark, [(n, int(n >= 95)) for n in range(101)])
    assert dict(
        collect_rows(
            toxicity._select_training_examples(docs_df, labels_df, 20, 120)
            .groupBy("label")
            .count()
        )
    ) == {0: 12, 1: 5}


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_keeps_all_documents_without_labels(spark, rows):
    docs_df = make_documents_df(spark, rows)
    empty_labels_df = labels(spark, [])
    assert toxicity.drop_toxic(
        docs_df, toxicity.fit_toxicity(docs_df, empty_labels_df)
    ).count() == len(rows)
    assert ranking.rank_by_labels(docs_df, empty_labels_df).filter(
        "kept AND score >= 0.3"
    ).count() == len(rows)


def test_ranks_by_preferences_and_drops_lowest_ranked_fraction(spark):
    rng = random.Random(5)
    noise = {n: rng.random() for n in range(200)}
    rows = [
        (
            n,
            " ".join(
                word + "#" * (position < 120 * noise[n])
                for position, word in enumerate(generate_text(n).split())
            ),
        )
        for n in noise
    ]
    pairs = [
        tuple(sorted(rng.sample(range(150), 2), key=noise.get)) for _ in range(1_500)
    ] + [(None, 1), (1, 777)]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    ranked_df = ranking.rank_by_preferences(
        docs_df, feed.make_df(spark, "winner long, loser long", pairs), drop_share=0.25
    )
    actual = collect_rows(ranked_df)
    assert len(actual) == docs_df.count() and all(
        0 <= score <= 1 and is_kept == (score >= 0.3) for *_, score, is_kept in actual
    )
    assert sum(not is_kept for *_, is_kept in actual) == pytest.approx(
        len(actual) / 4, abs=2
    )
    held_out = [
        (noise[i], strength) for i, strength, *_ in actual if i in range(150, 200)
    ]
    assert np.corrcoef(np.array(held_out).T)[0, 1] < -0.95


def test_strengths_maximize_regularized_pairwise_likelihood(spark):
    rng = random.Random(6)
    rows = [
        (n, generate_text(n, rng.randrange(5, 90)) + " #" * rng.randrange(9))
        for n in range(40)
    ]
    pairs = [tuple(rng.sample(range(40), 2)) for _ in range(150)]
    features_df = ranking.extract_features(make_documents_df(spark, rows))
    preferences_df = feed.make_df(spark, "winner long, loser long", pairs)
    features, lower_bounds, upper_bounds, weights = ranking.fit_ranker(
        features_df, preferences_df
    )
    scaled_features = {
        doc_id: np.array(
            [
                min(max((values[n] - low) / (high - low), 0), 1)
                for n, low, high in zip(features, lower_bounds, upper_bounds)
            ]
        )
        for doc_id, values in collect_rows(features_df.select("doc_id", "features"))
    }
    feature_diffs = [
        scaled_features[winner] - scaled_features[loser] for winner, loser in pairs
    ]
    assert sum(
        diff / (1 + np.exp(diff @ weights)) for diff in feature_diffs
    ) == pytest.approx(weights, abs=1e-5)

    ranked_rows = sorted(
        collect_rows(
            ranking.rank_by_preferences(
                make_documents_df(spark, rows), preferences_df, drop_share=0.25
            )
        )
    )
    strengths = np.array([scaled_features[n] @ weights for n in range(40)])
    odds = 0.3 / 0.7 * np.exp(strengths - np.sort(strengths)[9])
    assert np.array([row[1:3] for row in ranked_rows]) == pytest.approx(
        np.column_stack([strengths, odds / (1 + odds)])
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, query):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n))
        for n in range(120)
    ]
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(120)]
    results = []
    for flipped in (False, True):
        label_rows = [
            (n, int((n % 4 == 0) != (flipped and held_out[n]))) for n in range(120)
        ]
        results.append(
            sorted(
                collect_rows(
                    query(
                        spark,
                        write_corpus(spark, tmp_path / str(flipped), rows, label_rows),
                    )
                )
            )
        )
    assert np.array(results[0]) == pytest.approx(np.array(results[1]), abs=1e-9)
    assert [row[1] for row in results[0]] == held_out and {
        row[3] for row in results[0]
    } == {0, 1}


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, large_sample_dir, query, column):
    labels_df = read_corpus(spark, large_sample_dir, "labels")
    predictions_df = (
        query(spark, large_sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_rows(predictions_df.select(column, "predicted")))
    for label in (0, 1):
        assert confusion_matrix[label, label] > 0.9 * (
            confusion_matrix[label, 0] + confusion_matrix[label, 1]
        )


def test_training_uses_all_labelled_documents(spark):
    # "zwibble" appears only in documents that a 20,000-row sample ordered by ID hash would exclude.
    ids_df = spark.range(20_200).select(F.col("id").alias("doc_id"))
    highest_hash_ids = [
        i
        for (i,) in collect_rows(ids_df.orderBy(F.xxhash64("doc_id").desc()).limit(200))
    ]
    text_col = F.concat(
        F.lit("w"),
        "doc_id",
        F.when(F.col("doc_id").isin(highest_hash_ids), " zwibble").otherwise(
            " grobnax"
        ),
    )
    docs_df = ids_df.select("doc_id", text_col.alias("text")).union(
        make_documents_df(
            spark, [(30_000 + n, generate_text(n)) for n in range(200)]
        ).select("doc_id", "text")
    )
    model = toxicity.fit_toxicity(
        docs_df,
        docs_df.select("doc_id", (F.col("doc_id") < 30_000).cast("int").alias("label")),
    )
    ((*_, toxic_log_likelihood, clean_log_likelihood),) = collect_rows(
        toxicity.score_toxicity(make_documents_df(spark, [(1, "zwibble")]), model)
    )
    assert (
        toxic_log_likelihood > np.log(1e-4)
        and toxic_log_likelihood > clean_log_likelihood
    )


def test_multi_pass_join_model_matches_broadcast_model(spark, monkeypatch):
    train_rows = [
        (n, generate_toxic_text(n) if n % 3 == 0 else generate_text(n, 60))
        for n in range(90)
    ]
    docs_df = make_documents_df(
        spark, [*train_rows, train_rows[1], *make_edge_case_rows()]
    )
    labels_df = labels(spark, [(n, int(n % 3 == 0)) for n in range(90)])
    broadcast_model = toxicity.fit_toxicity(docs_df, labels_df)
    monkeypatch.setattr(toxicity, "PASS_CHARS", 20_000)
    join_model = toxicity.fit_toxicity(docs_df, labels_df, max_broadcast_pairs=0)
    assert isinstance(join_model.models, kneser_ney.ModelTables)

    scored_dfs = (
        toxicity.score_toxicity(docs_df, model).fillna(-1)
        for model in (broadcast_model, join_model)
    )
    expected, actual = (
        np.array(sorted(collect_rows(scored_df))) for scored_df in scored_dfs
    )
    assert actual == pytest.approx(expected, abs=1e-9)
    assert sorted_rows(toxicity.drop_toxic(docs_df, join_model)) == sorted_rows(
        toxicity.drop_toxic(docs_df, broadcast_model)
    )
