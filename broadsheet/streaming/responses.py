"""Streaming jobs that process the search service's response log."""

from collections.abc import Iterator
from datetime import datetime
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from broadsheet.functions.times import MICROS_PER_SECOND, MINUTE, time_bucket
from broadsheet.operators.enrich import enrich
from broadsheet.schemas import (
    DIGEST_COLUMNS,
    FLAG,
    INT,
    LONG,
    MONTH_SCHEMA,
    ORIGIN_SCHEMA,
    RAW_ROW_SCHEMA,
    REJECT_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from broadsheet.session import scratch_space
from broadsheet.sources import responses
from broadsheet.streaming.running import (
    MicroBatchTable,
    IncrementalResult,
    StreamConfig,
    latest_by_key,
)


def is_first_in_task(id_column: str) -> Column:
    """Flag the first occurrence of each ID within a task, for map-side deduplication before a shuffle."""

    @F.arrow_udf("boolean")
    def is_first(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first_index_by_id, row_counter = {}, count()
        for ids in batches:
            indexed_ids = zip(ids.to_pylist(), row_counter)
            yield pa.array(
                [
                    first_index_by_id.setdefault(row_id, index) == index
                    for row_id, index in indexed_ids
                ],
                pa.bool_(),
            )

    return is_first(id_column)


class ResponseLoader:
    """Appends each response's enriched articles exactly once, partitioned by year and month.

    A batch rerun is a separate response and is also appended. Invalid responses and articles with
    an invalid timestamp are written to the rejects table with a reason.
    """

    ROW = build_schema(
        build_schema(response_id=LONG, position=INT),
        [
            field
            for field in RAW_ROW_SCHEMA
            if field.name not in (*ORIGIN_SCHEMA.names, *DIGEST_COLUMNS)
        ],
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self._articles = MicroBatchTable(
            spark, f"{output_dir}/articles", self.ROW, MONTH_SCHEMA.names
        )
        self._rejects = MicroBatchTable(spark, f"{output_dir}/rejected", REJECT_SCHEMA)

    def start(self, responses_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start loading the ``responses_df`` stream. Bodies are shuffled once, and only IDs are kept in state."""
        deduplicated_df = responses_df.filter(
            is_first_in_task("response_id")
        ).dropDuplicates(["response_id"])
        writer = deduplicated_df.writeStream.foreachBatch(self._load)
        return config.start(self.spark, writer)

    def read(self) -> DataFrame:
        """Return the articles loaded so far."""
        return self._articles.read()

    def read_rejects(self) -> DataFrame:
        """Return the records rejected so far."""
        return self._rejects.read()

    def _load(self, responses_df: DataFrame, micro_batch_id: int) -> None:
        with scratch_space(self.spark) as materialize:
            parsed_df = materialize(
                responses.parse_entries(
                    responses.drop_valid_bodies(responses.decode(responses_df))
                )
            )
            articles_df = enrich(responses.get_accepted_articles(parsed_df))
            self._articles.write(
                articles_df.withColumn("position", F.col("position").cast("int")),
                micro_batch_id,
            )
            self._rejects.write(
                responses.get_rejected_records(parsed_df), micro_batch_id
            )


class UnansweredRuns:
    """Detects runs that receive no 2xx response within ``timeout_seconds`` of starting.

    A stream-stream outer join requires watermarks, which would drop late rows. Instead, events are grouped
    into time buckets as wide as the timeout. A run's timeout spans the rest of its bucket and the start of the
    next, so only the last response in its bucket and the first in the next matter. Both streams feed a
    single aggregation with constant-size state per run and bucket, regardless of arrival order.
    """

    RUN = build_schema(run_id=LONG, started_at=TIME, phrase=TEXT, run_date=TEXT)

    def __init__(
        self, spark: SparkSession, output_dir: str, timeout_seconds: int = 10 * MINUTE
    ):
        self.spark, self.patience = spark, timeout_seconds
        status_schema = build_schema(self.RUN, answered=FLAG)
        self._verdicts = IncrementalResult(
            spark, output_dir, status_schema, latest_by_key("run_id")
        )

    def start(
        self, runs_df: DataFrame, responses_df: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start the streaming query on ``runs_df`` and ``responses_df``."""
        run_starts_df = runs_df.select(
            "run_id",
            time_bucket("started_at", self.patience).alias("slot"),
            F.struct(*self.RUN.names).alias("run"),
        )
        response_bucket = time_bucket("fetched_at", self.patience)
        successes_df = responses_df.filter(responses.is_success()).select(
            "run_id",
            "fetched_at",
            F.explode(F.array(response_bucket, response_bucket - 1)).alias("slot"),
        )
        fetched_micros = F.unix_micros("fetched_at")
        grouped_events = run_starts_df.unionByName(
            successes_df, allowMissingColumns=True
        ).groupBy("run_id", "slot")
        bucket_stats_df = grouped_events.agg(
            F.max("run").alias("run"),
            F.max(F.when(response_bucket == F.col("slot"), fetched_micros)).alias(
                "last_here"
            ),
            F.min(F.when(response_bucket > F.col("slot"), fetched_micros)).alias(
                "first_next"
            ),
        )
        started_micros = F.unix_micros("run.started_at")
        deadline_micros = started_micros + self.patience * MICROS_PER_SECOND
        is_answered = (F.col("last_here") >= started_micros) | (
            F.col("first_next") <= deadline_micros
        )
        run_status_df = bucket_stats_df.filter(F.col("run").isNotNull()).select(
            "run.*", F.coalesce(is_answered, F.lit(False)).alias("answered")
        )
        writer = run_status_df.writeStream.outputMode("update").foreachBatch(
            self._verdicts.write
        )
        return config.start(self.spark, writer)

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the runs that are unanswered so far. Pass ``now`` to exclude those that have not yet timed out."""
        unanswered_df = (
            self._verdicts.read().filter(~F.col("answered")).drop("answered")
        )
        if now is None:
            return unanswered_df
        deadline_micros = (
            F.unix_micros("started_at") + self.patience * MICROS_PER_SECOND
        )
        return unanswered_df.filter(deadline_micros < F.unix_micros(F.lit(now)))
