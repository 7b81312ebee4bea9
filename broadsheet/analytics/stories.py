"""Cross-publisher story analytics: syndication, clusters of related articles, and source influence.

Articles are grouped by SHA-256 fingerprints of their full text, so the text is never shuffled.
Members of a group are always connected to one representative rather than joined pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.evaluation import evaluate_once
from broadsheet.functions.identity import require_article_ids
from broadsheet.functions.text import clean_text, fingerprint, fold
from broadsheet.operators.graphs import connected_components, pagerank
from broadsheet.operators.joins import join_null_safe
from broadsheet.operators.report import filter_dated
from broadsheet.session import checkpoint

# Shorter texts are boilerplate and would match unrelated articles.
MIN_LINKING_LENGTH = 20
MIN_STORY_LENGTH = 50


def _title_join_key() -> Column:
    return F.when(F.length(F.trim("title")) >= MIN_LINKING_LENGTH, fold("title"))


def syndicated_stories(articles: DataFrame) -> DataFrame:
    """Cleaned texts that several publishers ran: who had each first, and until when it spread."""
    texts = filter_dated(require_article_ids(articles)).filter(
        F.col("source_name").isNotNull() & F.col("content").isNotNull()
    )
    texts = texts.withColumn("text", evaluate_once(F.trim(clean_text("content"))))
    fingerprints = texts.filter(F.length("text") >= MIN_STORY_LENGTH).select(
        fingerprint("text").alias("story"),
        F.trim("source_name").alias("publisher"),
        "published_at",
        "article_id",
    )
    publisher_stats = (
        fingerprints.distinct()
        .groupBy("story", "publisher")
        .agg(
            F.min(F.struct("published_at", "article_id", "publisher")).alias("first"),
            F.max("published_at").alias("last"),
            F.count("*").alias("articles"),
        )
    )
    stories = publisher_stats.groupBy("story").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last_published_at"),
        F.sum("articles").alias("articles"),
        F.count("*").alias("publishers"),
    )
    return stories.filter(F.col("publishers") > 1).select(
        F.col("first.article_id").alias("first_article_id"),
        F.col("first.publisher").alias("first_publisher"),
        F.col("first.published_at").alias("first_published_at"),
        "last_published_at",
        "articles",
        "publishers",
    )


def story_clusters(articles: DataFrame) -> DataFrame:
    """Cluster articles into connected components by shared URL, headline or content.

    Returns each article's ``story_id`` (the smallest article id in its cluster) and ``story_size``.
    """
    articles = require_article_ids(articles)
    content_key = F.when(F.length("content") >= MIN_LINKING_LENGTH, F.col("content"))
    join_keys = F.array(F.col("url"), _title_join_key(), content_key)
    exploded_keys = articles.select(
        "article_id", F.posexplode(join_keys).alias("kind", "value")
    )
    article_keys = exploded_keys.filter(F.col("value").isNotNull())
    article_keys = checkpoint(
        article_keys.select("article_id", "kind", fingerprint("value").alias("value"))
    )
    groups = article_keys.groupBy("kind", "value").agg(
        F.min("article_id").alias("a"), F.max("article_id").alias("last")
    )
    representatives = groups.filter(F.col("a") < F.col("last")).drop("last")
    edges = join_null_safe(article_keys, representatives, ["kind", "value"]).select(
        "a", F.col("article_id").alias("b")
    )

    components = connected_components(edges)
    stories = components.groupBy("component").agg(
        F.min("node").alias("story_id"), F.count("*").alias("story_size")
    )
    clustered = join_null_safe(components, stories, ["component"]).withColumnRenamed(
        "node", "article_id"
    )
    return (
        articles.select("article_id")
        .distinct()
        .join(clustered, "article_id", "left")
        .select(
            "article_id",
            F.coalesce("story_id", "article_id").alias("story_id"),
            F.coalesce("story_size", F.lit(1)).alias("story_size"),
        )
    )


def count_republished_headlines(articles: DataFrame) -> DataFrame:
    """Count the headlines first published by source ``dst`` and republished by source ``src``."""
    with_source = filter_dated(articles).filter(F.col("source_id").isNotNull())
    with_title = with_source.withColumn("title", _title_join_key()).filter(
        F.col("title").isNotNull()
    )
    by_headline_and_source = with_title.groupBy(
        fingerprint("title").alias("headline"), F.col("source_id").alias("src")
    )
    first_publications = by_headline_and_source.agg(
        F.min(F.struct("published_at", "article_id")).alias("first")
    )
    origins = first_publications.groupBy("headline").agg(
        F.min_by("src", "first").alias("dst")
    )
    republished = join_null_safe(first_publications, origins, ["headline"]).filter(
        F.col("src") != F.col("dst")
    )
    return republished.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def source_influence(articles: DataFrame) -> DataFrame:
    """Score sources by PageRank over republished headlines. Republication by influential sources counts most."""
    edges = checkpoint(count_republished_headlines(articles))
    republish_counts = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("picked_up")
    )
    ranked = (
        pagerank(edges).join(republish_counts, "node", "left").fillna({"picked_up": 0})
    )
    return ranked.select(F.col("node").alias("source_id"), "picked_up", "score")
