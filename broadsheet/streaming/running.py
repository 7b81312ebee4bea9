"""Shared sources, query configuration and sinks for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from broadsheet.operators.ordering import get_latest_per_key
from broadsheet.schemas import FEED_TABLE_SCHEMAS, LONG, build_schema
from broadsheet.session import temporary_settings
from broadsheet.sources import files

# Without a watermark, state grows with the number of keys, so store it in RocksDB, not on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MICRO_BATCH = "micro_batch"
GENERATION = "generation"
BATCHES_PER_GENERATION = 32
NUM_SALTS = 64


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, max_bytes: str | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of the feed table ``table_name``.

    ``max_bytes`` (e.g. ``"64g"``) limits the micro-batch size; remaining files go to later batches.
    """
    reader = spark.readStream.schema(FEED_TABLE_SCHEMAS[table_name])
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location (``progress``), trigger and state settings for a streaming query.

    ``every`` is the trigger interval (e.g. ``"1 minute"``). If unset, the query processes all
    available data and stops. ``state_partitions`` defaults to the session's shuffle partitions
    and cannot change after the first start.
    """

    progress: str
    every: str | None = None
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        settings = STATE_STORE_CONF | files.PARQUET_SETTINGS
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with temporary_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.progress)
                .trigger(**trigger)
                .start()
            )


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], num_salts: int = NUM_SALTS
) -> DataFrame:
    """Keep the first row per key, no matter how late its duplicates arrive.

    Streaming deduplication shuffles all rows for a key to one task. To limit skew, a salted first
    pass spreads a hot key over ``num_salts`` tasks and emits at most that many rows per key.
    """
    salted_df = stream_df.withColumn(
        "_salt", F.pmod(F.spark_partition_id(), F.lit(num_salts))
    )
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )


@dataclass(frozen=True)
class MicroBatchTable:
    """A Parquet table partitioned by ``partitions``, if any, and then by micro-batch ID.

    A replayed micro-batch overwrites its own partitions, so every row is stored exactly once.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Sequence[str] = ()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Can be passed directly to ``foreachBatch``."""
        tagged_df = batch_df.select(self.schema.names).withColumn(
            MICRO_BATCH, F.lit(batch_id)
        )
        files.overwrite_partitions(
            tagged_df, self.path, [*self.partitions, MICRO_BATCH]
        )

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        return files.read_parquet(self.spark, self.path, self.schema)


@dataclass(frozen=True)
class IncrementalResult:
    """A result stored as per-micro-batch changes, which ``fold`` merges by key.

    Micro-batches are grouped into generations of ``span`` batches, each starting with a compacted
    snapshot of the previous generation. Only the latest generation is read, so read cost does not
    grow with the job's lifetime and older generations can be expired. The input to ``fold``
    includes the ``micro_batch`` column. ``partitions`` must be a subset of the merge keys;
    filtering on them enables partition pruning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame]
    span: int = BATCHES_PER_GENERATION
    partitions: Sequence[str] = ()

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changes. Idempotent: a replay overwrites the earlier write."""
        generation, batch_offset = divmod(batch_id, self.span)
        if generation and not batch_offset:
            tagged_df = changes_df.select(self.schema.names).withColumn(
                MICRO_BATCH, F.lit(batch_id)
            )
            changes_df = self.fold(self._changes(generation - 1).unionByName(tagged_df))
        table = MicroBatchTable(
            self.spark, self._folder(generation), self.schema, self.partitions
        )
        table.write(changes_df, batch_id)

    def read(self) -> DataFrame:
        """Return the merged result as of the last written micro-batch."""
        latest_gen = max(
            map(int, files.list_partition_values(self.spark, self.path, GENERATION)),
            default=0,
        )
        top_partition_col = (*self.partitions, MICRO_BATCH)[0]
        if latest_gen and not files.list_partition_values(
            self.spark, self._folder(latest_gen), top_partition_col
        ):
            latest_gen -= 1
        return self.fold(self._changes(latest_gen)).select(self.schema.names)

    def _folder(self, generation: int) -> str:
        return f"{self.path}/{GENERATION}={generation}"

    def _changes(self, generation: int) -> DataFrame:
        schema = build_schema(self.schema, micro_batch=LONG)
        return files.read_parquet(self.spark, self._folder(generation), schema)


def latest_by_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``fold`` function that keeps the latest row per key, for update-mode query output."""
    return lambda updates_df: get_latest_per_key(updates_df, keys, [MICRO_BATCH])
