"""A current-state table with one row per article URL, maintained by upserting later fetches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.times import year_month_key
from broadsheet.operators.batches import explode_reload_articles
from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.schemas import FLAG, INT, LONG, TEXT, TIME, build_schema
from broadsheet.session import checkpoint
from broadsheet.sources import files
from broadsheet.sources.safety_copies import BackupJournal

VALUE_SCHEMA = build_schema(title=TEXT, source_id=TEXT, published_at=TIME, content=TEXT)
FETCH_RANGE_SCHEMA = build_schema(first_fetched_at=TIME, last_fetched_at=TIME)

# Breaks ties between observations with the same fetch time. Stored so that merges are commutative.
TIE_BREAK_SCHEMA = build_schema(from_reload=FLAG, sighting_id=LONG, place=INT)

# URLs are partitioned by the month they were first seen. Most updates affect recent URLs, so a
# merge rewrites few partitions. A month may be further bucketed by URL hash.
PARTITION_KEY = "first_month"
ROW = build_schema(
    build_schema(url=TEXT),
    VALUE_SCHEMA,
    FETCH_RANGE_SCHEMA,
    TIE_BREAK_SCHEMA,
    first_month=TEXT,
)


def article_sightings(articles: DataFrame) -> DataFrame:
    """Convert archive rows to URL observations."""
    return _to_observations(
        articles, from_reload=False, sighting_id="article_id", place=F.lit(0)
    )


def reload_sightings(reloads: DataFrame) -> DataFrame:
    """Convert the entries of all reloads, including superseded ones, to URL observations."""
    entries = explode_reload_articles(reloads)
    return _to_observations(
        entries, from_reload=True, sighting_id="fetch_id", place=F.col("position")
    )


def _to_observations(
    df: DataFrame, from_reload: bool, sighting_id: str, place: Column
) -> DataFrame:
    return df.filter(F.col("url").isNotNull()).select(
        "url",
        "title",
        F.col("source.id").alias("source_id"),
        "published_at",
        "content",
        *(F.col("fetched_at").alias(name) for name in FETCH_RANGE_SCHEMA.names),
        F.lit(from_reload).alias("from_reload"),
        F.col(sighting_id).alias("sighting_id"),
        place.alias("place"),
    )


def _deduplicate_by_url(observations: DataFrame) -> DataFrame:
    sort_key = F.struct("last_fetched_at", *TIE_BREAK_SCHEMA.names)
    latest_record = F.max_by(
        F.struct(*VALUE_SCHEMA.names, "last_fetched_at", *TIE_BREAK_SCHEMA.names),
        sort_key,
    )
    latest_df = observations.groupBy("url").agg(
        latest_record.alias("newest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    flattened_df = latest_df.select("url", "first_fetched_at", "newest.*")
    return flattened_df.withColumn(
        PARTITION_KEY, year_month_key("first_fetched_at")
    ).select(ROW.names)


@dataclass(frozen=True)
class CurrentArticles:
    spark: SparkSession
    path: str
    buckets: int | None = None

    def read(self) -> DataFrame:
        """Return the latest values for each URL, with its first and last fetch times."""
        return files.read_parquet(self.spark, self.path, ROW).select(
            "url", *VALUE_SCHEMA.names, *FETCH_RANGE_SCHEMA.names
        )

    def build(self, observations: DataFrame) -> None:
        """Create the table from ``observations``. It must not exist yet; use ``merge`` for an existing table."""
        bucket_cols = self._bucket()
        partition_cols = [PARTITION_KEY, *bucket_cols]
        files.create(
            files.rebalance_by_partition(
                _deduplicate_by_url(observations).withColumns(bucket_cols),
                *partition_cols,
            ),
            self.path,
            partition_cols,
        )

    def merge(self, observations: DataFrame) -> None:
        """Upsert ``observations`` by URL. The merge is idempotent and never deletes rows.

        Affected partitions are found by scanning the URL column in the incoming URLs' buckets. Within
        them, only rows matching an incoming URL are shuffled, unless there are too many URLs to
        broadcast. New partition data is journaled before it replaces the old, so the next merge can
        complete one that was interrupted in between.
        """
        journal = BackupJournal(self.spark, self.path, ROW)
        journal.restore(lambda backup_df: self._replace(*self._merged(backup_df)))
        merged_df, partitions = self._merged(observations)
        with journal.of(merged_df) as backup_df:
            self._replace(backup_df, partitions)

    def _merged(
        self, observations: DataFrame
    ) -> tuple[DataFrame, set[files.PartitionValues]]:
        """Return the merged rows of the partitions affected by ``observations``, and those partitions."""
        bucket_cols = self._bucket()
        partition_cols = [PARTITION_KEY, *bucket_cols]
        incoming_df = checkpoint(
            _deduplicate_by_url(observations).withColumns(bucket_cols)
        )
        incoming_urls = broadcast_if_small(incoming_df.select("url"))
        existing_df = files.read_parquet(
            self.spark, self.path, build_schema(ROW, **dict.fromkeys(bucket_cols, LONG))
        )
        for name in bucket_cols:
            existing_df = existing_df.filter(
                F.col(name).isin(
                    sorted(map(int, files.collect_partition_values(incoming_df, name)))
                )
            )
        partitions = files.collect_partitions(
            join_null_safe(
                existing_df, incoming_urls, ["url"], "left_semi"
            ).unionByName(incoming_df),
            partition_cols,
        )
        existing_df = existing_df.filter(
            F.concat_ws("/", *partition_cols).isin(sorted(map("/".join, partitions)))
        )
        upserted_df = _deduplicate_by_url(
            join_null_safe(
                existing_df, incoming_urls, ["url"], "left_semi"
            ).unionByName(incoming_df)
        )
        return (
            join_null_safe(existing_df, incoming_urls, ["url"], "left_anti")
            .select(ROW.names)
            .unionByName(upserted_df),
            partitions,
        )

    def _replace(self, df: DataFrame, partitions: set[files.PartitionValues]) -> None:
        bucket_cols = self._bucket()
        files.replace_touched_partitions(
            df.withColumns(bucket_cols),
            self.path,
            [PARTITION_KEY, *bucket_cols],
            partitions,
        )

    def _bucket(self) -> dict[str, Column]:
        return files.bucket_columns(
            files.resolve_bucket_count(
                self.spark, self.path, PARTITION_KEY, self.buckets
            ),
            "url",
        )
