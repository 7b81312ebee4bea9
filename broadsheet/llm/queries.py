"""Predefined queries that run the corpus operators on a directory of tables. Each takes ``(spark, data_dir)``.

Each query returns one row per document, chunk or vector, with hashes in place of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from broadsheet.llm import (
    clustering,
    host_rules,
    mixing,
    packing,
    personal_data,
    pieces,
    ranking,
    repeats,
    simhash,
    tokens,
    toxicity,
)
from broadsheet.llm.labelled import is_held_out, select_training_labels
from broadsheet.llm.span_labelers import BASE_ENTITY_TYPES
from broadsheet.llm.tables import read_corpus

SOURCE_WEIGHTS = (1, 2, 3)


def _with_predictions(scored: DataFrame, cutoff: float) -> DataFrame:
    leading_columns = ["doc_id", is_held_out().alias("held_out"), "score"]
    predicted = (F.col("score") >= cutoff).cast("int").alias("predicted")
    return scored.select(
        *leading_columns, predicted, *scored.drop("doc_id", "score").columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training labels."""
    documents = read_corpus(spark, data_dir)
    model = toxicity.fit_toxicity(
        documents,
        select_training_labels(read_corpus(spark, data_dir, "labels"), "toxic"),
    )
    return _with_predictions(
        toxicity.score_toxicity(documents, model), toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a pairwise ranker fitted on the training labels."""
    labels = select_training_labels(read_corpus(spark, data_dir, "labels"), "quality")
    return _with_predictions(
        ranking.rank_by_labels(read_corpus(spark, data_dir), labels), ranking.CUTOFF
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with per-type counts and a hash of its base spans."""
    documents = read_corpus(spark, data_dir)
    detections = personal_data.find_personal_data(
        documents, personal_data.fit_span_model(documents)
    )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(entity_type: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == entity_type))
            .cast("long")
            .alias(f"n_{entity_type}")
        )

    return detections.select(
        "doc_id",
        *(count_spans(entity_type.name) for entity_type in BASE_ENTITY_TYPES),
        F.sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
        F.size(F.filter("spans", lambda span: ~span["base"]))
        .cast("long")
        .alias("n_added"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling through 1, 2, 3, for up to three epochs."""
    document_sizes = mixing.compute_document_sizes(read_corpus(spark, data_dir))
    return mixing.count_sampled_words(
        document_sizes,
        mixing.plan_mix(document_sizes, mixing.cycling_weights(SOURCE_WEIGHTS)),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing every 100-byte substring that occurred earlier in the corpus."""
    return repeats.remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences, returning each chunk's position and token id checksum."""
    documents = read_corpus(spark, data_dir)
    chunks = (
        tokens.tokenize_documents(documents)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack_chunks(chunks, packing.compute_num_packers(documents))


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether the document and its source pass the quality rules."""
    return host_rules.apply_host_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = simhash.group_near_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _list_digest(column_name: str) -> Column:
    return F.sha2(F.array_join(F.col(column_name).cast("array<string>"), ","), 256)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=8, ten iterations) on the valid vectors, returning assignments, distances and inertias."""
    result = clustering.cluster_vectors(
        clustering.to_fixed_point(read_corpus(spark, data_dir, "embeddings"))
    )
    clusters = result.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        _list_digest("centroid").alias("centroid_sha256"),
    )
    return result.assignments.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of its token ids and decoded text."""
    return pieces.encode_documents(
        read_corpus(spark, data_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _list_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
