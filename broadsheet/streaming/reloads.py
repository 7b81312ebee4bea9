"""Streaming job that applies incoming batch reloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from broadsheet.operators.batches import explode_reload_articles, get_latest_reloads
from broadsheet.plans.store import ArticleStore
from broadsheet.schemas import BATCH_SCHEMA, BATCH_KEY
from broadsheet.session import checkpoint
from broadsheet.streaming.running import StreamConfig


class BatchReplacer:
    """Replaces batches in a store's raw zone, ignoring stale and duplicate reloads.

    With ``publish``, each micro-batch is also published to the clean table and the stored report.
    The ledger of applied reloads is written last, so a micro-batch interrupted before that point is
    reapplied on restart.
    """

    def __init__(self, store: ArticleStore, *, publish: bool = False):
        self.store, self.publish = store, publish
        self._ledger = store.applied_reloads

    def start(self, reloads_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the streaming query that applies ``reloads_df``."""
        writer = reloads_df.writeStream.foreachBatch(
            lambda micro_batch_df, _: self.apply(micro_batch_df)
        )
        return config.start(self.store.spark, writer)

    def apply(self, reloads_df: DataFrame) -> None:
        """Apply the latest reload for each batch if it is newer than the one currently applied."""
        candidates_df = self._ledger.compare(get_latest_reloads(reloads_df))
        pending_df = checkpoint(
            candidates_df.filter(~F.col("outdated") & ~F.col("applied"))
        )
        self.store.load(explode_reload_articles(pending_df), batches=pending_df)
        if self.publish:
            self.store.publish_batches(pending_df)
        self._ledger.add(pending_df)

    def read(self) -> DataFrame:
        """Return the current reload ID and summary statistics for every stored or emptied batch."""
        grouped_articles = self.store.raw.read().groupBy(*BATCH_KEY)
        batch_stats_df = grouped_articles.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("url").alias("urls"),
            F.max("published_at").alias("newest_published_at"),
        )
        batches_df = self._ledger.in_force().join(
            batch_stats_df, list(BATCH_KEY), "full"
        )
        columns = [
            *BATCH_SCHEMA.names,
            "reload_id",
            "row_count",
            "urls",
            "newest_published_at",
        ]
        return batches_df.select(columns).fillna(0, ["row_count", "urls"])
