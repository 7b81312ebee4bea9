"""Toxicity classification with class-conditional language models.

Each text is scored under two Kneser-Ney models, trained on toxic and on ordinary documents. The only
feature is the log-likelihood ratio: the difference between the two log-likelihoods, divided by the
word count. A monotonically increasing calibration curve, fitted on held-out documents, maps that
ratio to a probability.

Each model predicts a word in two steps, so that inflections and compounds share their stem's statistics.
It predicts the stem given the previous stem, backing off to the stem unigram, and then the word form
given its stem. At every order, an n-gram is counted once per distinct preceding stem. Unlike raw
counts, these continuation counts are not inflated by near-duplicates or repeated lines.

Edge cases: texts are never truncated. A text without words scores 0. Duplicate rows and rows with a
null ``doc_id`` are each scored. Training texts are deduplicated. Without toxic training examples,
nothing is classified as toxic. An empty input produces an empty result.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.kneser_ney import (
    DISCOUNT,
    LABELS,
    ModelArrays,
    ModelTables,
    collect_model_arrays,
    compute_token_probabilities,
    fit_model_tables,
    with_token_probabilities,
)
from broadsheet.llm.labelled import sample_labels, clean_labels
from broadsheet.llm.logistic import fit_logistic
from broadsheet.llm.texts import (
    TokenizedBatch,
    as_bytes,
    iter_text_batches,
    combine,
    hash_strings,
    split_words,
    make_text_udf,
)
from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.operators.ordering import with_positions
from broadsheet.session import scratch_space, materialize_to_parquet

# Models with up to this many pairs are broadcast. Larger ones are joined to the words, with the same result.
MAX_BROADCAST_PAIRS = 4_000_000

# Large inputs are counted in multiple passes, one per shard of the stems, to reduce the size of each shuffle.
PASS_CHARS = 50_000_000
MAX_PASSES = 4

CALIBRATION_EVERY = 4
RIDGE = 0.05
THRESHOLD = 0.5

STEM_CHARS = 5
QUOTES_AND_DASHES = "“”„‘’«»…–—¿¡"
PUNCTUATION_TO_SPACE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)

# Uniform backoff probability for any stem or word form, used below the lowest n-gram order.
UNKNOWN_CHANCE = 2.0**-20

# Sentinel contexts for a text's first stem and for unigrams. A word form's context is the bitwise NOT of its stem.
START, NO_CONTEXT = 0, 1

# The stem preceding a bigram is only used for continuation counts, so this many hash buckets are enough.
VARIETY = 1 << 16
SIGHTING = ["earlier", "context", "token", "form", "label"]

# Ratios are scaled linearly up to about this magnitude and logarithmically beyond, so outliers do not skew calibration.
RATIO_UNIT = 0.01

# Scaled ratios are binned to this many decimals. Each bin is fitted as its mean, weighted by its count.
RATIO_DECIMALS = 4


class ToxicityModel(NamedTuple):
    """The language models (broadcast or as tables) and the logistic calibration of their log-likelihood ratio."""

    models: Broadcast | ModelTables
    intercept: float
    slope: float


class _WordKeys(NamedTuple):
    """Stem and word form hashes for each vocabulary entry, and the previous stem for each of the ``words``."""

    words: TokenizedBatch
    stems: np.ndarray
    forms: np.ndarray
    previous: np.ndarray


def _compute_word_keys(texts: pa.Array) -> _WordKeys:
    """Tokenize texts and hash the stems and word forms, after removing punctuation and lowercasing."""
    cleaned = pa.array(
        [text.translate(PUNCTUATION_TO_SPACE) for text in as_bytes(texts)],
        pa.large_binary(),
    )
    words = split_words(cleaned.cast(pa.large_string()))
    vocab = pc.utf8_trim(pc.utf8_lower(words.vocabulary), QUOTES_AND_DASHES)
    stems, forms = (
        hash_strings(s).view(np.int64)
        for s in (pc.utf8_slice_codeunits(vocab, 0, STEM_CHARS), vocab)
    )
    return _WordKeys(words, stems, forms, _before(words, stems[words.codes]))


def _before(words: TokenizedBatch, values: np.ndarray) -> np.ndarray:
    """Lag per-word values by one within each text, using ``START`` for the first word."""
    return np.where(np.diff(words.owners, prepend=-1) > 0, START, np.roll(values, 1))


def _iter_ngram_occurrences(
    share: int, shares: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield stem trigrams with their word ``form`` and label for one shard of the stems, deduplicated per batch."""
    for batch in batches:
        for offset, texts in iter_text_batches(batch["text"]):
            words, stems, forms, previous = _compute_word_keys(texts)
            labels = batch["label"].to_numpy()[offset + words.owners].astype(np.int64)
            columns = [
                _before(words, previous) % VARIETY,
                previous,
                stems[words.codes],
                forms[words.codes],
                labels,
            ]
            in_shard = columns[2] % shares == share
            columns = [column[in_shard] for column in columns]
            unique_idx = np.unique(
                reduce(combine, (col.view(np.uint64) for col in columns)),
                return_index=True,
            )[1]
            yield pa.record_batch([column[unique_idx] for column in columns], SIGHTING)


def _fit_language_models(examples: DataFrame, discount: float) -> ModelTables:
    count_cols = [f"n{label}" for label in LABELS]
    schema = ", ".join(f"{name} long" for name in SIGHTING)
    continuation_counts = [
        F.count_if(F.col(name) > 0).alias(name) for name in count_cols
    ]
    num_passes = min(
        math.ceil((examples.agg(F.sum("chars")).first()[0] or 1) / PASS_CHARS),
        MAX_PASSES,
    )

    def count_ngrams(share: int) -> DataFrame:
        ngrams = examples.select("text", "label").mapInArrow(
            partial(_iter_ngram_occurrences, share, num_passes), schema
        )
        by_word = (
            ngrams.repartition("context", "token")
            .distinct()
            .groupBy("context", "token", "form")
        )
        with scratch_space(examples.sparkSession) as stage:
            words = stage(
                by_word.agg(
                    *(
                        F.count_if(F.col("label") == label).alias(f"n{label}")
                        for label in LABELS
                    )
                )
            )
            bigrams = words.groupBy("context", "token").agg(
                *(F.sum(name).alias(name) for name in count_cols)
            )
            unigrams = bigrams.groupBy(
                F.lit(NO_CONTEXT).cast("long").alias("context"), "token"
            ).agg(*continuation_counts)
            forms = words.groupBy(F.bitwise_not("token").alias("context"), "form").agg(
                *continuation_counts
            )
            return materialize(bigrams.union(unigrams).union(forms))

    with scratch_space(examples.sparkSession) as materialize:
        return fit_model_tables(
            reduce(lambda acc, df: acc.union(df), map(count_ngrams, range(num_passes))),
            discount,
        )


def _evidence(models_bc: Broadcast, text: Column | str) -> Column:
    """Return a struct of the word count (``words``) and the per-word ``ordinary`` and ``toxic`` log-likelihoods."""

    def compute_likelihoods(texts: pa.Array) -> list[np.ndarray]:
        models, (words, stems, forms, previous) = ModelArrays(
            *models_bc.value
        ), _compute_word_keys(texts)
        p_unigram = compute_token_probabilities(
            models, np.full_like(stems, NO_CONTEXT), stems, UNKNOWN_CHANCE
        )
        p_form = compute_token_probabilities(models, ~stems, forms, UNKNOWN_CHANCE)
        p_bigram = compute_token_probabilities(
            models, previous, stems[words.codes], p_unigram.take(words.codes, axis=0)
        )
        log_probs = np.log(p_bigram * p_form.take(words.codes, axis=0))
        return [
            words.counts,
            *(
                words.total(column) / np.maximum(words.counts, 1)
                for column in log_probs.T
            ),
        ]

    return make_text_udf(
        compute_likelihoods, "words long, ordinary double, toxic double"
    )(text)


def _iter_word_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per word with the text's ``digest``, the ``previous`` stem and the word's ``stem`` and ``form``."""
    for batch in batches:
        for offset, texts in iter_text_batches(batch["text"]):
            words, stems, forms, previous = _compute_word_keys(texts)
            columns = [
                batch["digest"].take(offset + words.owners),
                previous,
                stems[words.codes],
                forms[words.codes],
            ]
            yield pa.record_batch(columns, ["digest", "previous", "stem", "form"])


def _compute_likelihoods_by_join(
    documents: DataFrame, tables: ModelTables, digest: Column
) -> DataFrame:
    """Compute ``_evidence`` per ``_digest`` for texts with words. Duplicates inflate ``words`` but not the means."""
    texts = documents.select(digest.alias("digest"), "text")
    transitions = texts.mapInArrow(
        _iter_word_transitions, "digest binary, previous long, stem long, form long"
    )
    stem = F.col("stem")
    p_uniform = [F.lit(UNKNOWN_CHANCE)] * len(LABELS)
    probs = transitions.drop("digest").distinct()
    probs = with_token_probabilities(
        probs, tables, F.lit(NO_CONTEXT).cast("long"), stem, p_uniform, "alone"
    )
    probs = with_token_probabilities(
        probs, tables, F.bitwise_not(stem), F.col("form"), p_uniform, "ending"
    )
    probs = with_token_probabilities(
        probs,
        tables,
        F.col("previous"),
        stem,
        [F.col("alone")[c] for c in LABELS],
        "following",
    )
    class_names = dict(zip(LABELS, ("ordinary", "toxic")))
    log_probs = (
        F.log(F.col("following")[c] * F.col("ending")[c]).alias(name)
        for c, name in class_names.items()
    )
    with scratch_space(documents.sparkSession) as materialize:
        scored = join_null_safe(
            transitions.drop("stem"),
            materialize(probs.select("previous", "form", *log_probs)),
            ["previous", "form"],
        )
        likelihoods = F.struct(
            F.count("*").alias("words"),
            *(F.avg(name).alias(name) for name in class_names.values()),
        )
        return materialize_to_parquet(
            scored.groupBy(F.col("digest").alias("_digest")).agg(
                likelihoods.alias("_evidence")
            )
        )


def _with_likelihoods(
    documents: DataFrame, models: Broadcast | ModelTables
) -> DataFrame:
    """Add an ``_evidence`` column with each row's word count and per-word log-likelihoods."""
    if isinstance(models, Broadcast):
        return documents.withColumn("_evidence", _evidence(models, "text"))
    digest = F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))
    likelihoods = _compute_likelihoods_by_join(documents, models, digest)
    joined = join_null_safe(
        documents.withColumn("_digest", digest), likelihoods, ["_digest"], "left"
    )
    default = F.struct(
        F.lit(0).cast("long").alias("words"),
        F.lit(0.0).alias("ordinary"),
        F.lit(0.0).alias("toxic"),
    )
    return joined.withColumn("_evidence", F.coalesce("_evidence", default)).drop(
        "_digest"
    )


def _scaled_log_likelihood_ratio(likelihoods: Column) -> Column:
    return F.asinh((likelihoods["toxic"] - likelihoods["ordinary"]) / RATIO_UNIT)


def _select_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int | None = None,
    max_chars: int | None = None,
) -> DataFrame:
    """Select distinct labelled texts within any given limits. ``calibrates`` flags a stratified holdout set."""
    doc_labels = (
        clean_labels(labels)
        if max_per_class is None
        else sample_labels(labels, documents, max_per_class)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.join(broadcast_if_small(doc_labels), "doc_id")
    texts = texts.withColumns(
        {"key": F.xxhash64("text"), "chars": F.length("text").cast("long")}
    )
    # Deduplicate by doc_id so that a document with many rows contributes only one.
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("key"))
    texts = materialize_to_parquet(
        texts.withColumn("first", row_number).filter(F.col("first") == 1).drop("first")
    )
    deduped = texts.groupBy("key", "chars").agg(
        F.max(F.struct("label", "doc_id")).alias("top")
    )
    deduped = deduped.select("key", "chars", "top.*")
    if max_chars is not None:
        cumulative_chars = F.sum("chars").over(
            Window.partitionBy("label").orderBy("key")
        )
        deduped = deduped.filter(F.col("chars") <= max_chars).withColumn(
            "so_far", cumulative_chars
        )
        deduped = deduped.filter(F.col("so_far") <= max_chars)
    is_holdout = ((F.col("position") - 1) % CALIBRATION_EVERY == 1).alias("calibrates")
    selected = with_positions(deduped, ["key", "chars"], ["label"]).select(
        "doc_id", is_holdout
    )
    return texts.join(broadcast_if_small(selected), "doc_id")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int | None = None,
    max_chars_per_class: int | None = None,
    discount: float = DISCOUNT,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> ToxicityModel:
    """Fit a toxicity model on all of ``labels`` (``doc_id``, ``label``: 1 for toxic, 0 for ordinary).

    Each distinct labelled text is used either to train the language models or for calibration. For a
    quick experiment, set the limits to use a hash sample instead: at most ``max_per_class`` documents
    and ``max_chars_per_class`` total characters per class.
    """
    examples = _select_training_examples(
        documents, labels, max_per_class, max_chars_per_class
    )
    models = _fit_language_models(examples.filter(~F.col("calibrates")), discount)
    if models.pairs.count() <= max_broadcast_pairs:
        models = documents.sparkSession.sparkContext.broadcast(
            tuple(collect_model_arrays(models))
        )
    holdout = _with_likelihoods(
        examples.filter("calibrates").select("text", "label"), models
    )
    holdout = holdout.select(
        "label", _scaled_log_likelihood_ratio(F.col("_evidence")).alias("ratio")
    )
    bins = holdout.groupBy("label", F.round("ratio", RATIO_DECIMALS))
    bins = bins.agg(F.avg("ratio").alias("ratio"), F.count("*").alias("texts")).select(
        "ratio", "label", "texts"
    )
    table = bins.toArrow().sort_by([("ratio", "ascending"), ("label", "ascending")])
    # Add one pseudo-observation as a prior that a text with a ratio of 0 is ordinary.
    ratios, targets, counts = (
        np.append(column.to_numpy(), prior)
        for column, prior in zip(table.columns, (0, 0, 1))
    )
    intercept, slope = fit_logistic(
        np.column_stack([np.ones_like(ratios), ratios]), targets, counts, RIDGE
    ).tolist()
    # A non-positive slope means no signal was learned, so fall back to a constant non-toxic score.
    return (
        ToxicityModel(models, intercept, slope)
        if slope > 0
        else ToxicityModel(models, min(intercept, -1.0), 0.0)
    )


def _toxicity_score(model: ToxicityModel, likelihoods: Column) -> Column:
    logit = model.intercept + model.slope * _scaled_log_likelihood_ratio(likelihoods)
    return F.when(likelihoods["words"] > 0, 0.5 + 0.5 * F.tanh(0.5 * logit)).otherwise(
        0.0
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1 and per-word log-likelihood for each class."""
    likelihoods = F.col("_evidence")
    return _with_likelihoods(documents.select("doc_id", "text"), model.models).select(
        "doc_id",
        _toxicity_score(model, likelihoods).alias("score"),
        likelihoods["toxic"].alias("toxic_log_likelihood"),
        likelihoods["ordinary"].alias("ordinary_log_likelihood"),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    is_below_threshold = _toxicity_score(model, F.col("_evidence")) < threshold
    return (
        _with_likelihoods(documents, model.models)
        .filter(is_below_threshold)
        .drop("_evidence")
    )
