"""Publisher and author analytics: name history, publishing patterns and rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.text import byline_names, source_label, url_host
from broadsheet.functions.times import utc_day, utc_hour, year_month_key
from broadsheet.operators.joins import join_null_safe
from broadsheet.operators.ordering import top_with_ties
from broadsheet.operators.report import count_by_day, filter_dated


def build_source_name_history(articles: DataFrame) -> DataFrame:
    """List each source id's names with first and last seen times, flagging the latest as ``is_current``."""
    trimmed = filter_dated(articles).withColumn("source_name", F.trim("source_name"))
    names = (
        trimmed.filter(F.col("source_id").isNotNull() & (F.col("source_name") != ""))
        .groupBy("source_id", "source_name")
        .agg(
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
            F.count("*").alias("articles"),
        )
    )
    newest_first = F.struct(-F.unix_micros("last_seen"), "source_name")
    current_names = names.groupBy("source_id").agg(
        F.min_by("source_name", newest_first).alias("current")
    )
    is_current = (F.col("source_name") == F.col("current")).alias("is_current")
    return join_null_safe(names, current_names, ["source_id"]).select(
        *names.columns, is_current
    )


def match_sources_by_host(articles: DataFrame, publishers: DataFrame) -> DataFrame:
    """Look up the publisher by URL ``host`` for each article without a source id."""
    by_host = publishers.filter(F.col("domain").isNotNull()).groupBy(
        F.lower("domain").alias("host")
    )
    source_lookup = by_host.agg(F.min("source_id").alias("source_id"))
    without_source = articles.filter(F.col("source_id").isNull())
    hosts = without_source.select(
        "article_id", url_host("url").alias("host")
    ).distinct()
    return join_null_safe(hosts, source_lookup, ["host"], "left")


def find_top_publishers(articles: DataFrame) -> DataFrame:
    """Find each day's most active publishers, falling back to the source name when the id is null.

    Name cardinality is unbounded, so each task keeps only its top rows instead of windowing a whole day.
    """
    publisher = source_label(F.coalesce("source_id", "source_name"))
    counts = count_by_day(articles.withColumn("publisher", publisher), "publisher")
    totals = counts.groupBy("day").agg(
        F.sum("num_articles").alias("articles"), F.count("*").alias("publishers")
    )
    top_publishers = top_with_ties(counts, ["day"], "num_articles").join(totals, "day")
    date_col = F.col("day").cast("string").alias("date_col")
    return top_publishers.select(
        date_col, "publisher", "num_articles", "articles", "publishers"
    )


def find_top_source_streaks(articles: DataFrame) -> DataFrame:
    """Find each streak of consecutive days on which a source had the most articles, including ties."""
    top_sources = top_with_ties(
        count_by_day(articles, "source_id"), ["day"], "num_articles"
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("source_id").orderBy("day"))
    )
    by_streak = top_sources.withColumn("run", streak_key).groupBy("source_id", "run")
    return by_streak.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("days"),
        F.sum("num_articles").alias("num_articles"),
    ).drop("run")


def compute_hour_of_week_profile(articles: DataFrame) -> DataFrame:
    """Compute each source's article count and share by UTC weekday (Monday = 1) and hour."""
    weekday = (F.weekday(utc_day("published_at")) + 1).alias("weekday")
    by_hour = filter_dated(articles).groupBy(
        "source_id", weekday, utc_hour("published_at").alias("hour")
    )
    share = F.col("articles") / F.sum("articles").over(Window.partitionBy("source_id"))
    return by_hour.agg(F.count("*").alias("articles")).withColumn("share", share)


def compute_monthly_coverage(articles: DataFrame, publishers: DataFrame) -> DataFrame:
    """Count each month's articles by publisher country, category and language.

    Articles are pre-aggregated per source before the publisher lookup, so both sides of the join are small.
    """
    dimensions = ["country", "category", "language"]
    by_month = filter_dated(articles).groupBy(
        year_month_key("published_at").alias("year_month"), "source_id"
    )
    publisher_lookup = publishers.select(
        "source_id", F.lit(True).alias("listed"), *dimensions
    )
    counts = by_month.agg(F.count("*").alias("articles")).join(
        publisher_lookup, "source_id", "left"
    )
    groups = counts.fillna({"listed": False}).groupBy(
        "year_month", "listed", *dimensions
    )
    share = F.col("articles") / F.sum("articles").over(Window.partitionBy("year_month"))
    totals = groups.agg(
        F.sum("articles").alias("articles"), F.count("source_id").alias("sources")
    )
    return totals.withColumn("share", share)


def find_top_authors(articles: DataFrame, places: int = 10) -> DataFrame:
    """Find each month's top authors by distinct URL count, including ties. A byline can list several authors."""
    author_urls = (
        filter_dated(articles)
        .filter(F.col("author").isNotNull() & F.col("url").isNotNull())
        .select(
            year_month_key("published_at").alias("year_month"),
            F.explode(byline_names("author")).alias("author"),
            "url",
        )
    )
    counts = author_urls.groupBy("year_month", "author").agg(
        F.count_distinct("url").alias("urls")
    )
    return top_with_ties(counts, ["year_month"], "urls", places)
