from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from broadsheet.llm import logistic, personal_data, tokens
from broadsheet.llm.labelled import is_held_out
from broadsheet.llm.span_labelers import BASE_ENTITY_TYPES, candidates
from broadsheet.session import materialize_to_parquet
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
    write_corpus,
)
from tests.llm.test_classifiers import generate_toxic_text


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n), "abc"[n % 3])
        for n in range(240)
    ]
    rows += [
        (300, generate_toxic_text(300), "a"),
        (301, generate_text(1), None),
        (302, generate_text(302) + " ann@mail.example.com", "c"),
    ]
    rows += [(*row, None) for row in make_edge_case_rows()]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n % 4 == 0)) for n in range(240)]
    )

    docs_df = make_documents_df(spark, rows)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize_to_parquet(stage(spark, docs_df, data_dir))
        results[name] = collect_rows(docs_df)
        assert name == "packing" or tuple(docs_df.columns) == corpus_pipeline.COLUMNS
    id_counts = {
        name: Counter(row[0] for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert {n for n in range(303) if id_counts["toxicity"][n]} == {
        n for n in range(240) if n % 4
    } | {301, 302}
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == Counter(
        [301, 1_001, 1_002, 1_050]
    )
    assert id_counts["personal_data"] == id_counts["near_duplicates"]
    redacted = [
        (row[1][-7:], row[4]) for row in results["personal_data"] if row[0] == 302
    ]
    assert redacted == [("[EMAIL]", len(generate_text(302)) + 8)]
    words_before, words_after = (
        sum(len(split_words(row[1])) for row in results[name])
        for name in ("personal_data", "mixing")
    )
    assert abs(words_before - words_after) <= 2
    assert max(id_counts["mixing"].values()) > 1
    assert set(id_counts["mixing"]) < set(id_counts["personal_data"])

    tokenizer = Tokenizer.from_file(tokens.get_default_tokenizer_path())
    expected_token_counts = Counter(
        i
        for row in results["mixing"]
        for i in [*tokenizer.encode(row[1], add_special_tokens=False).ids, 2]
    )
    assert (
        Counter(
            i
            for row in results["packing"]
            for i in np.frombuffer(row[4], "<u4").tolist()
        )
        == expected_token_counts
    )
    assert sorted_rows(
        corpus_pipeline.run(spark, data_dir).select(docs_df.columns[:5])
    ) == sorted_rows(docs_df[docs_df.columns[:5]])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )


def test_toxicity_stage_trains_without_sampling_labels(spark, tmp_path):
    # In the training data, "zwibble" appears only in synthetic toxic documents that a 20,000-row sample by ID hash would exclude.
    train_ids_df = (
        spark.range(26_000).select(F.col("id").alias("doc_id")).filter(~is_held_out())
    )
    unsampled_ids = {
        i
        for (i,) in collect_rows(
            train_ids_df.orderBy(F.xxhash64("doc_id")).offset(20_000)
        )
    }
    rows = [
        (n, f"w{n} " + ("zwibble " if n in unsampled_ids else "grobnax ") * 2)
        for n in range(26_000)
    ]
    rows += [(30_000 + n, generate_text(n, 20)) for n in range(26_000)]
    labels = [(n, int(n < 30_000)) for n, _ in rows]
    rows += [(60_000, "zwibble zwibble"), (60_001, generate_text(60_001, 20))]
    filtered_df = corpus_pipeline.drop_toxic(
        spark, make_documents_df(spark, rows), write_corpus(spark, tmp_path, [], labels)
    )
    assert collect_rows(filtered_df.select("doc_id").filter("doc_id >= 60000")) == [
        (60_001,)
    ]


def test_personal_data_stage_trains_on_all_candidates(spark):
    # Synthetic sentences: every name gets the same labeler votes but is followed by a unique word.
    texts = [f"we met dr. Zorb Quill w{n}" for n in range(3_000)]
    name_spans = [
        span
        for doc_spans in candidates(pa.array(texts))
        for span in doc_spans
        if span.kind >= len(BASE_ENTITY_TYPES)
    ]
    assert (
        len({span.features for span in name_spans}) == 3_000
        and len({span.votes for span in name_spans}) == 1
    )
    model = personal_data.fit_span_model(
        make_documents_df(spark, list(enumerate(texts)))
    )
    assert all(
        model.weights.get(feature % logistic.NUM_HASH_BUCKETS, 0) > 0
        for span in name_spans
        for feature in span.features
    )


def test_spark_logistic_weights_match_exact_fit(spark):
    rows = [([7, 10 + n % 5, 20 + n % 3], n % 4 / 3, 1.0 + n % 2) for n in range(120)]
    examples_df = spark.createDataFrame(
        rows, "features array<long>, target double, count double"
    )
    actual = logistic.fit_sparse_logistic(examples_df)
    feature_ids = sorted(actual)
    features = np.array([[float(i in row[0]) for i in feature_ids] for row in rows])
    expected = logistic.fit_logistic(
        features, *(np.array([row[n] for row in rows]) for n in (1, 2))
    )
    assert len(feature_ids) == 9 and np.allclose(
        [actual[i] for i in feature_ids], expected, atol=0.01
    )
