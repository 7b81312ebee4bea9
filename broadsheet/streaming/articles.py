"""Streaming jobs that process incoming articles."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from broadsheet.functions.text import TEXT_FIELDS
from broadsheet.functions.times import MICROS_PER_SECOND, MINUTE, time_bucket
from broadsheet.operators import report
from broadsheet.operators.enrich import flatten_source
from broadsheet.operators.matching import PhraseMatcher
from broadsheet.operators.search import match_searches, filter_valid_searches
from broadsheet.schemas import LONG, REPORT_COUNTS_SCHEMA, TEXT, TIME, build_schema
from broadsheet.session import checkpoint, checkpoint_with_metrics
from broadsheet.sources import files
from broadsheet.sources.report_store import ReportStore
from broadsheet.streaming.running import (
    MicroBatchTable,
    IncrementalResult,
    StreamConfig,
    deduplicate_stream,
    latest_by_key,
)


class LiveReport:
    """Incrementally updates the daily report, correcting past days when late articles arrive.

    Counts are additive, so each micro-batch stores partial counts per source and per publication time,
    partitioned by month. The report for each affected day is then recomputed from its stored counts.
    """

    COUNTS = build_schema(REPORT_COUNTS_SCHEMA, year_month=TEXT)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self._counts = IncrementalResult(
            spark,
            f"{output_dir}/counts",
            self.COUNTS,
            self._add_up,
            partitions=["year_month"],
        )
        self._report = ReportStore(spark, f"{output_dir}/report")

    def start(self, articles_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the streaming query on ``articles_df``."""
        report_input_df = flatten_source(articles_df).select(
            "published_at", "source_id"
        )
        return config.start(
            self.spark, report_input_df.writeStream.foreachBatch(self._update)
        )

    def read(self) -> DataFrame:
        """Return the report as of the latest micro-batch, ordered by day."""
        return self._report.read()

    def counts_for(self, days: Collection[str]) -> DataFrame:
        """Return the stored counts needed to report on ``days``, reading only their month partitions.

        Months missing from the report are returned in full, since an interrupted run may have lost them.
        """
        months = {day[:7] for day in days}
        year_month = F.col("year_month")
        missing_months = months - self._report.months()
        needs_refresh = F.col("date_col").isin(sorted(days)) | year_month.isin(
            sorted(missing_months)
        )
        return self._counts.read().filter(
            year_month.isin(sorted(months)) & needs_refresh
        )

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        grouped_counts = counts_df.groupBy(
            "year_month", "date_col", "source_id", "published_at"
        )
        return grouped_counts.agg(F.sum("num_articles").alias("num_articles"))

    def _update(self, articles_df: DataFrame, micro_batch_id: int) -> None:
        counts_df = report.compute_report_counts(articles_df).withColumn(
            "year_month", F.substring("date_col", 1, 7)
        )
        counts_df, metrics = checkpoint_with_metrics(
            counts_df, days=F.collect_set("date_col")
        )
        self._counts.write(counts_df, micro_batch_id)

        totals_df = self.counts_for(metrics["days"])
        has_timestamp = F.col("published_at").isNotNull()
        self._report.replace_days(
            report.join_daily(
                totals_df.filter(~has_timestamp), totals_df.filter(has_timestamp)
            ),
            metrics["days"],
        )


class SlidingHourCounts:
    """Counts articles per phrase in one-hour windows that slide every 15 minutes.

    State is kept in 15-minute tumbling windows, so each article updates one state row instead of four.
    Each tumbling window is rolled up into its four sliding windows at read time.
    """

    WINDOW, SLIDE = "1 hour", "15 minutes"
    QUARTER = build_schema(
        phrase=TEXT, start=TIME, articles=LONG, without_source_id=LONG
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self._quarters = IncrementalResult(
            spark, output_dir, self.QUARTER, latest_by_key("phrase", "start")
        )

    def start(self, articles_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the streaming query on ``articles_df``. Only updated 15-minute windows are written."""
        grouped_articles = report.filter_dated(articles_df).groupBy(
            "phrase", F.window("published_at", self.SLIDE)
        )
        counts_df = grouped_articles.agg(
            F.count("*").alias("articles"),
            F.count_if(F.isnull("source.id")).alias("without_source_id"),
        ).withColumn("start", F.col("window.start"))
        writer = counts_df.writeStream.outputMode("update").foreachBatch(
            self._quarters.write
        )
        return config.start(self.spark, writer)

    def read(self) -> DataFrame:
        """Return the current counts for every non-empty sliding window."""
        grouped_counts = self._quarters.read().groupBy(
            "phrase", F.window("start", self.WINDOW, self.SLIDE)
        )
        count_columns = ("articles", "without_source_id")
        return grouped_counts.agg(
            *(F.sum(name).alias(name) for name in count_columns)
        ).select(
            "phrase",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *count_columns,
        )


class LinkDeduplicator:
    """Deduplicates articles by URL, emitting the first occurrence of each."""

    ROW = build_schema(url=TEXT, article_id=LONG, phrase=TEXT, title=TEXT)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.folder = spark, output_dir

    def start(self, articles_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the streaming query on ``articles_df``. The output can itself be read as a stream."""
        links_df = articles_df.filter(F.col("url").isNotNull()).select(self.ROW.names)
        writer = deduplicate_stream(links_df, ["url"]).writeStream.format("parquet")
        return config.start(self.spark, writer.option("path", self.folder))

    def read(self) -> DataFrame:
        """Return all rows emitted so far."""
        return files.read_parquet(self.spark, self.folder, self.ROW)


class SearchAlerts:
    """Emits one alert for each saved search that an incoming article matches."""

    ROW = build_schema(search_id=LONG, article_id=LONG, url=TEXT, published_at=TIME)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self._alerts = MicroBatchTable(spark, output_dir, self.ROW)

    def start(
        self, articles_df: DataFrame, searches_df: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start matching the ``articles_df`` stream against the static ``searches_df`` table.

        Articles are prefiltered during the scan, so those ruled out are never shuffled or kept in state.
        """
        valid_searches_df = filter_valid_searches(searches_df)
        matcher = PhraseMatcher(valid_searches_df)

        def write_alerts(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
            # Checkpoint first: a stateful micro-batch must be evaluated exactly once, which matching does not guarantee.
            matches_df = match_searches(
                checkpoint(micro_batch_df), valid_searches_df, matcher
            )
            self._alerts.write(matches_df, micro_batch_id)

        candidates_df = matcher.shortlist(
            articles_df.select("article_id", "url", "published_at", *TEXT_FIELDS)
        )
        writer = deduplicate_stream(
            candidates_df, ["article_id"]
        ).writeStream.foreachBatch(write_alerts)
        return config.start(self.spark, writer)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()


class PublishingBursts:
    """Sessionizes each source's articles into bursts with no gap longer than ``max_gap_seconds``.

    Events are grouped into time buckets as wide as the maximum gap. A bucket cannot span two bursts, so its
    state is just a first timestamp, last timestamp and count. Unlike a session window, this allows partial
    aggregation before the shuffle and needs no watermark, and a late article can still merge two bursts.
    """

    SLOT = build_schema(
        source_id=TEXT,
        slot=LONG,
        first_published_at=TIME,
        last_published_at=TIME,
        articles=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_gap_seconds: int = 30 * MINUTE,
        min_articles: int = 3,
    ):
        self.spark = spark
        self.max_pause = max_gap_seconds
        self.min_articles = min_articles
        self._slots = IncrementalResult(
            spark, output_dir, self.SLOT, latest_by_key("source_id", "slot")
        )

    def start(self, articles_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the streaming query on ``articles_df``."""
        with_source_df = report.filter_dated(flatten_source(articles_df)).filter(
            F.col("source_id").isNotNull()
        )
        bucket = time_bucket("published_at", self.max_pause).alias("slot")
        bucket_stats_df = with_source_df.groupBy("source_id", bucket).agg(
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
            F.count("*").alias("articles"),
        )
        writer = bucket_stats_df.writeStream.outputMode("update").foreachBatch(
            self._slots.write
        )
        return config.start(self.spark, writer)

    def read(self) -> DataFrame:
        """Return the bursts as of the latest micro-batch, including those that may still grow.

        The window function runs over each source's time buckets, of which there are only a few dozen per day.
        """
        source_window = Window.partitionBy("source_id").orderBy("slot")
        previous_end = F.lag("last_published_at").over(source_window)
        gap_micros = F.unix_micros("first_published_at") - F.unix_micros(previous_end)
        bursts_df = (
            self._slots.read()
            .withColumn("starts_anew", gap_micros > self.max_pause * MICROS_PER_SECOND)
            .withColumn("burst", F.count_if("starts_anew").over(source_window))
            .groupBy("source_id", "burst")
            .agg(
                F.min("first_published_at").alias("first_published_at"),
                F.max("last_published_at").alias("last_published_at"),
                F.sum("articles").alias("articles"),
            )
        )
        return bursts_df.filter(F.col("articles") >= self.min_articles).drop("burst")
