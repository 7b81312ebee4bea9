"""Cluster articles into topics using only their text, and label each topic with its top terms."""

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.identity import require_article_ids
from broadsheet.functions.text import extract_article_words
from broadsheet.operators.joins import join_null_safe
from broadsheet.operators.ordering import top_n_per_group
from broadsheet.session import checkpoint

NUM_TOPICS = 7
TERMS_PER_TOPIC = 5

# Words outside these document frequency bounds say little about a topic. The lower bound alone caps
# the vocabulary at 500 times the average words per article, so it needs no top-N truncation.
RARE_SHARE, COMMON_SHARE = 0.002, 0.2
MAX_VOCAB_SIZE = 2**31 - 1
ITERATIONS_PER_SPLIT = 12


def discover_topics(
    articles: DataFrame,
    topics: int = NUM_TOPICS,
    terms: int = TERMS_PER_TOPIC,
    seed: int = 0,
    shares: tuple[float, float] = (RARE_SHARE, COMMON_SHARE),
) -> DataFrame:
    """Return one row per article id with its zero-based ``topic`` and that topic's ``topic_terms``."""
    tokenized = require_article_ids(articles).select(
        "article_id", F.array_distinct(extract_article_words()).alias("words")
    )
    documents = checkpoint(tokenized.dropDuplicates(["article_id"]))
    assignments = checkpoint(assign_topics(documents, topics, seed, shares))
    with_terms = join_null_safe(
        assignments.drop("words"),
        F.broadcast(get_top_topic_terms(assignments, terms)),
        ["topic"],
        "left",
    )
    return with_terms.withColumn("topic_terms", F.coalesce("topic_terms", F.array()))


def assign_topics(
    documents: DataFrame, topics: int, seed: int, shares: tuple[float, float]
) -> DataFrame:
    """Add a ``topic`` column by clustering the L2-normalized TF-IDF vectors of ``words``.

    Bisecting k-means initializes each split from the cluster's centroid. Plain k-means initializes from
    individual articles, which on short texts tends to produce one large cluster and several tiny ones.
    """
    min_doc_freq, max_doc_freq = shares
    vectorizer = CountVectorizer(
        inputCol="words",
        outputCol="tf",
        minDF=min_doc_freq,
        maxDF=max_doc_freq,
        vocabSize=MAX_VOCAB_SIZE,
    )
    vectorizer_model = None if documents.isEmpty() else vectorizer.fit(documents)
    if vectorizer_model is None or not vectorizer_model.vocabulary:
        return documents.withColumn("topic", F.lit(0))
    term_counts = vectorizer_model.transform(documents)
    tfidf = (
        IDF(inputCol="tf", outputCol="tfidf").fit(term_counts).transform(term_counts)
    )
    vectors = Normalizer(inputCol="tfidf", outputCol="features").transform(tfidf)
    kmeans = BisectingKMeans(
        k=topics, maxIter=ITERATIONS_PER_SPLIT, seed=seed, predictionCol="topic"
    )
    return kmeans.fit(vectors).transform(vectors).select(*documents.columns, "topic")


def get_top_topic_terms(assignments: DataFrame, terms: int) -> DataFrame:
    """Return one row per topic with its ``topic_terms``: words frequent in that topic and rare in others.

    A word's score is ``p * log(p / q)``, where p and q are its relative frequencies in the topic and in
    the whole archive. This is its contribution to the topic's KL divergence from the archive.
    """
    occurrences = assignments.select("topic", F.explode("words").alias("word"))
    counts = occurrences.groupBy("topic", "word").agg(F.count("*").alias("here"))
    topic_sizes = assignments.groupBy("topic").agg(
        F.sum(F.size("words")).alias("topic_words")
    )
    topic_sizes = topic_sizes.withColumn(
        "all_words", F.sum("topic_words").over(Window.partitionBy())
    )
    corpus_freq = F.sum("here").over(Window.partitionBy("word")) / F.col("all_words")
    topic_freq = F.col("here") / F.col("topic_words")
    scored = counts.join(F.broadcast(topic_sizes), "topic").withColumn(
        "score", topic_freq * F.log(topic_freq / corpus_freq)
    )
    top_terms = top_n_per_group(
        scored, [F.desc("score"), F.desc("here"), "word"], terms, ["topic"]
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("position", "word")))
    return top_terms.groupBy("topic").agg(
        sorted_terms.getField("word").alias("topic_terms")
    )
