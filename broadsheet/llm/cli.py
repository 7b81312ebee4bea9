"""Apply a corpus operator to a Parquet table and write the result to a new directory.

Commands that filter or rewrite documents preserve all input columns, so they can be chained.
Every command finishes by printing SUCCESS or FAILURE.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.arguments import JobRejectedError
from broadsheet.llm import (
    clustering,
    fingerprints,
    host_rules,
    mixing,
    packing,
    personal_data,
    piece_model,
    pieces,
    prefix_trie,
    ranking,
    repeats,
    simhash,
    tokens,
    toxicity,
    url_lists,
)
from broadsheet.llm.labelled import select_training_labels
from broadsheet.plans.outcome import SUCCESS, run_job
from broadsheet.session import build_session
from broadsheet.sources.files import exists

Command = Callable[[DataFrame, argparse.Namespace], DataFrame]


def _recompute_n_chars(documents: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, after ``text`` has been rewritten."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def _drop_toxic(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter out toxic documents using language models trained on toxic and non-toxic text."""
    labels_df = select_training_labels(
        documents.sparkSession.read.parquet(args.labels), "toxic"
    )
    return toxicity.drop_toxic(
        documents, toxicity.fit_toxicity(documents, labels_df), args.threshold
    )


def _drop_near_duplicates(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Deduplicate with SimHash, keeping one document per group of near duplicates."""
    return simhash.drop_near_duplicates(
        documents, args.shingle_words, args.max_distance
    )


def _remove_repeated_passages(
    documents: DataFrame, args: argparse.Namespace
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence of each."""
    return _recompute_n_chars(repeats.drop_repeats(documents, args.min_length))


def _redact(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL]."""
    return _recompute_n_chars(
        personal_data.redact_personal_data(documents, args.threshold)
    )


def _mix(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Resample each source to its weighted share of the word count."""
    weights = mixing.named_weights(dict(args.weights), args.others)
    return _recompute_n_chars(
        mixing.mix_documents(documents, weights, args.share, args.max_epochs, args.seed)
    )


def _pack(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    return packing.assemble_sequences(
        packing.pack_documents(documents, args.tokenizer, args.length, args.end_id)
    )


def _sketch(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Compute a sketch of each document for containment estimation."""
    return fingerprints.sketch_documents(documents, args.scale, args.shingle_words)


def _check_host_rules(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Evaluate the quality rules for each document and its host."""
    return host_rules.apply_host_rules(
        documents, args.host, host_rules.QualityRules(min_words=args.min_words)
    )


def _check_blocked_urls(captures: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Flag captures whose URL was blocked as of their fetched_at timestamp."""
    return url_lists.flag_blocked_captures(
        captures, captures.sparkSession.read.parquet(args.entries)
    )


def _rank(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Score document quality with a model trained on preference pairs."""
    return ranking.rank_by_preferences(
        documents, documents.sparkSession.read.parquet(args.pairs), args.drop_share
    )


def _cluster(embeddings: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Run k-means on the embeddings and assign each vec_id to a cluster."""
    if args.centroids and exists(embeddings.sparkSession, args.centroids):
        raise JobRejectedError("output_exists", args.centroids)
    vectors_df = clustering.to_fixed_point(embeddings, args.dimensions, args.scale)
    kmeans_result = clustering.cluster_vectors(
        vectors_df, args.clusters, args.rounds, args.seed
    )
    if args.centroids:
        kmeans_result.clusters.withColumn("scale", F.lit(args.scale)).write.parquet(
            args.centroids
        )
    return kmeans_result.assignments


def _assign_clusters(embeddings: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Assign each vec_id to the nearest centroid saved by a previous clustering run."""
    clusters_df = embeddings.sparkSession.read.parquet(args.centroids)
    dimensions_and_scale = clusters_df.select(F.size("centroid"), "scale").first()
    if dimensions_and_scale is None:
        raise JobRejectedError("no_clusters", args.centroids)
    return clustering.assign_vectors(
        clustering.to_fixed_point(embeddings, *dimensions_and_scale), clusters_df
    )


def _encode(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Encode each document's text as SentencePiece token IDs."""
    encoded = pieces.encode_documents(documents, args.model)
    return pieces.with_offsets(encoded, args.model) if args.offsets else encoded


def _decode(encoded: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Decode SentencePiece token IDs back into text."""
    return pieces.decode_documents(encoded, args.model)


def _list_conversation_prefixes(
    turns: DataFrame, args: argparse.Namespace
) -> DataFrame:
    """List conversation prefixes with the number of words that sharing each prefix would save."""
    trie = prefix_trie.build_trie(turns)
    return (
        prefix_trie.compute_shared_prefix_stats(trie)
        if args.by_conversation
        else trie.nodes
    )


def source_weight(argument: str) -> tuple[str, float]:
    """Parse a ``source=weight`` argument. The source name may itself contain an equals sign."""
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="broadsheet.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Command, **defaults: float | str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.add_argument("input", help="Parquet table")
        subparser.add_argument("output", help="new folder")
        for option, default in defaults.items():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        subparser.set_defaults(run=run)
        return subparser

    toxicity_parser = add_command(
        "drop-toxic", _drop_toxic, threshold=toxicity.THRESHOLD
    )
    toxicity_parser.add_argument(
        "--labels", required=True, help="Parquet table of doc_id and toxic, 0 or 1"
    )
    add_command(
        "drop-near-duplicates",
        _drop_near_duplicates,
        shingle_words=simhash.SHINGLE_WORDS,
        max_distance=simhash.MAX_DISTANCE,
    )
    add_command(
        "drop-repeats", _remove_repeated_passages, min_length=repeats.MIN_LENGTH
    )
    add_command("redact", _redact, threshold=personal_data.THRESHOLD)
    mix_parser = add_command("mix", _mix, others=0.0, share=1.0, max_epochs=3.0, seed=0)
    mix_parser.add_argument(
        "weights", nargs="+", type=source_weight, metavar="source=weight"
    )
    pack_parser = add_command(
        "pack", _pack, length=tokens.SEQUENCE_LENGTH, end_id=tokens.EOS_TOKEN_ID
    )
    pack_parser.add_argument(
        "--tokenizer",
        help=f"tokenizers file; default: $TOKENIZER_DIR/{tokens.DEFAULT_TOKENIZER}",
    )
    add_command(
        "sketch",
        _sketch,
        scale=fingerprints.SCALE,
        shingle_words=fingerprints.SHINGLE_WORDS,
    )
    add_command(
        "judge-hosts",
        _check_host_rules,
        host="source",
        min_words=host_rules.QualityRules.min_words,
    )
    urls_parser = add_command("judge-urls", _check_blocked_urls)
    urls_parser.add_argument(
        "--entries",
        required=True,
        help="Parquet table of dated block and allow entries",
    )
    rank_parser = add_command("rank", _rank, drop_share=0.1)
    rank_parser.add_argument(
        "--pairs", required=True, help="Parquet table of winner and loser ids"
    )
    cluster_parser = add_command(
        "cluster",
        _cluster,
        dimensions=clustering.DIMENSIONS,
        scale=clustering.SCALE,
        clusters=clustering.NUM_CLUSTERS,
        rounds=clustering.NUM_ITERATIONS,
        seed=clustering.SEED,
    )
    cluster_parser.add_argument(
        "--centroids", help="also store the clusters in this new folder"
    )
    add_command("assign", _assign_clusters).add_argument(
        "--centroids", required=True, help="folder that cluster wrote"
    )
    encode_parser = add_command("encode", _encode)
    encode_parser.add_argument(
        "--offsets", action="store_true", help="add where in the text each id ends"
    )
    for sentencepiece_parser in (encode_parser, add_command("decode", _decode)):
        sentencepiece_parser.add_argument(
            "--model",
            help=f"SentencePiece file; default: $TOKENIZER_DIR/{piece_model.DEFAULT_MODEL}",
        )
    trie_parser = add_command("trie", _list_conversation_prefixes)
    trie_parser.add_argument(
        "--by-conversation",
        action="store_true",
        help="list each conversation's shared turns instead",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()

    def run_and_write() -> None:
        # Fail fast: most operators run eagerly, so the write would detect an existing path too late.
        if exists(spark, args.output):
            raise JobRejectedError("output_exists", args.output)
        args.run(spark.read.parquet(args.input), args).write.parquet(args.output)

    result = run_job(run_and_write)
    print(result.outcome)
    return 0 if result.outcome == SUCCESS else 1
