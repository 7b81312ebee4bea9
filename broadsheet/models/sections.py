"""Train a text classifier that predicts editorial sections from labelled articles.

The model is complement naive Bayes (Rennie, Shih, Teevan and Karger, 2003), which avoids bias toward
the majority class when labels are scarce. Training aggregates word counts per section, and
prediction needs no shuffle.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.identity import require_article_ids
from broadsheet.functions.text import TEXT_FIELDS, extract_article_words
from broadsheet.operators.joins import join_null_safe
from broadsheet.session import checkpoint_with_metrics

# Feature hashing bounds the model size without dropping any words.
NUM_FEATURES = 1 << 18

# Minimum document frequency: features in fewer labelled articles are ignored.
MIN_ARTICLES = 3

# Every fifth article id is held out for evaluation.
HOLD_OUT_EVERY = 5


def split_labels(labels: DataFrame) -> DataFrame:
    """Add a ``split`` column that assigns each label to ``train`` or ``test``."""
    is_holdout = F.col("article_id") % HOLD_OUT_EVERY == 0
    return labels.withColumn("split", F.when(is_holdout, "test").otherwise("train"))


def _with_words(articles: DataFrame) -> DataFrame:
    return articles.withColumn("words", extract_article_words())


def train(
    articles: DataFrame,
    labels: DataFrame,
    min_doc_freq: int = MIN_ARTICLES,
    num_features: int = NUM_FEATURES,
) -> PipelineModel | None:
    """Fit a ``section`` classifier on all ``labels``. Return None if no label matches an article."""
    texts = require_article_ids(articles).select("article_id", *TEXT_FIELDS)
    labelled = join_null_safe(
        texts, labels.select("article_id", "section"), ["article_id"]
    ).distinct()
    examples, metrics = checkpoint_with_metrics(
        _with_words(labelled).select("section", "words"), rows=F.count("*")
    )
    if not metrics["rows"]:
        return None
    label_indexer = StringIndexer(
        inputCol="section", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    stages = [
        HashingTF(
            inputCol="words", outputCol="present", numFeatures=num_features, binary=True
        ),
        IDF(inputCol="present", outputCol="features", minDocFreq=min_doc_freq),
        NaiveBayes(modelType="complement", probabilityCol=""),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_section",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(examples))


def predict(articles: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_section`` to every row, including rows without text. It is null if ``model`` is None."""
    if model is None:
        return articles.withColumn("predicted_section", F.lit(None).cast("string"))
    return model.transform(_with_words(articles)).select(
        *articles.columns, "predicted_section"
    )


def classify(articles: DataFrame, labels: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training split, save the model, and return each article's split and predicted section.

    ``model_path`` must not exist. Score later batches with ``predict(batch, PipelineModel.load(model_path))``.
    """
    splits = split_labels(labels)
    model = train(articles, splits.filter(F.col("split") == "train"))
    if model is not None:
        model.save(model_path)
    predictions = (
        predict(require_article_ids(articles), model)
        .select("article_id", "predicted_section")
        .distinct()
    )
    with_split = predictions.join(splits, "article_id", "left").fillna(
        {"split": "unlabelled"}
    )
    return with_split.select("article_id", "split", "predicted_section")
