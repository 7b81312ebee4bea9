"""Archive storage for old batches: their original fields and pre-aggregated counts for the daily report."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.operators import report
from broadsheet.operators.enrich import flatten_source
from broadsheet.operators.projection import conform_to_schema
from broadsheet.schemas import DATE, REPORT_COUNTS_SCHEMA, build_schema
from broadsheet.sources import files
from broadsheet.sources.raw_zone import RawZone
from broadsheet.sources.state import JsonStateStore


class Archive:
    """Stores all batches before ``cutoff``. Data left on or after that date by an interrupted run is ignored."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.zone = RawZone(spark, f"{path}/rows", schema=schema)
        self._summary = f"{path}/summary"
        self._state = JsonStateStore(spark, f"{path}/_state")

    def cutoff(self) -> date | None:
        """Return the first unarchived batch date, or None if nothing has been archived."""
        cutoff_str = self._state.read().get("cutoff")
        return cutoff_str and date.fromisoformat(cutoff_str)

    def covers(self) -> Column:
        """Return a predicate matching rows whose batch date is before the cutoff."""
        cutoff = self.cutoff()
        return F.col("batch_date") < cutoff if cutoff else F.lit(False)

    def read(self) -> DataFrame:
        """Read the archived rows."""
        return self.zone.read().filter(self.covers())

    def counts(self) -> DataFrame:
        """Read each batch date's summary counts by day and source, and by publication time, without article text."""
        counts = files.read_parquet(
            self.spark,
            self._summary,
            build_schema(REPORT_COUNTS_SCHEMA, batch_date=DATE),
        )
        return counts.filter(self.covers()).drop("batch_date")

    def replace_batches(
        self, articles: DataFrame, batches: DataFrame, *, from_here: bool = False
    ) -> None:
        """Overwrite ``batches`` with ``articles`` and recompute the summary for the affected dates."""
        dates = files.collect_partition_values(batches, "batch_date")
        if not dates:
            return
        partition_cols = (
            self.zone.directory_of(batches)
            if from_here
            else self.zone.make_room(articles)
        ).columns()
        rebalanced = files.rebalance_by_partition(
            conform_to_schema(articles, self.zone.schema).withColumns(partition_cols),
            *partition_cols,
        )
        self.zone.replace_batches(rebalanced, batches, from_here=from_here)
        self.summarise(dates)

    def summarise(self, dates: set[str]) -> None:
        """Recompute the summary counts for the given batch dates from the stored rows."""
        counts = report.compute_report_counts(
            flatten_source(self.zone.read_dates(dates)), ["batch_date"]
        )
        files.replace_single_key_partitions(
            files.rebalance_by_partition(counts, "batch_date"),
            self._summary,
            "batch_date",
            dates,
        )

    def dates_with(self, source_id: str) -> set[str]:
        """Return the batch dates whose summary contains ``source_id``."""
        counts = files.read_parquet(
            self.spark,
            self._summary,
            build_schema(REPORT_COUNTS_SCHEMA, batch_date=DATE),
        )
        return files.collect_partition_values(
            counts.filter(F.col("source_id") == source_id), "batch_date"
        )

    def move_cutoff(self, cutoff_date: date) -> None:
        """Mark all batches before ``cutoff_date`` as archived."""
        self._state.update(cutoff=cutoff_date.isoformat())
