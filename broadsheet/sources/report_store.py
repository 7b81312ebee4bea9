"""Storage for the daily report, with support for replacing individual days.

Each day has only a few rows, so the report is partitioned by month to avoid small files.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.report import sort_report
from broadsheet.schemas import REPORT_SCHEMA, TEXT, build_schema
from broadsheet.session import checkpoint
from broadsheet.sources import files

PARTITION_KEY = "year_month"


@dataclass(frozen=True)
class ReportStore:
    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any month partition exists, ignoring files left by a failed first write."""
        return bool(self.months())

    def read(self) -> DataFrame:
        """Read the report, sorted by day."""
        return sort_report(self._stored().drop(PARTITION_KEY))

    def write(self, report: DataFrame) -> None:
        """Overwrite the entire report."""
        self.replace_months(report, self.months())

    def replace_months(self, report: DataFrame, months: Collection[str] = ()) -> None:
        """Overwrite the months present in ``report``, and truncate any of ``months`` that receive no rows."""
        months = self.months() & set(months)
        rows = files.rebalance_by_partition(
            report.withColumn(PARTITION_KEY, F.substring("date_col", 1, 7)),
            PARTITION_KEY,
        )
        files.replace_single_key_partitions(
            checkpoint(rows) if months else rows, self.path, PARTITION_KEY, months
        )

    def replace_days(self, report: DataFrame, days: Iterable[str]) -> None:
        """Replace ``days`` with the rows of ``report``; a day with no new rows is deleted.

        Other days in the same months are retained unchanged.
        """
        days = sorted(days)
        months = sorted({day[:7] for day in days})
        retained_df = self._stored().filter(
            F.col(PARTITION_KEY).isin(months) & ~F.col("date_col").isin(days)
        )
        self.replace_months(report.unionByName(retained_df.drop(PARTITION_KEY)), months)

    def months(self) -> set[str]:
        """Return the months (yyyy-MM) that have a partition directory."""
        return files.list_partition_values(self.spark, self.path, PARTITION_KEY)

    def _stored(self) -> DataFrame:
        return files.read_parquet(
            self.spark, self.path, build_schema(REPORT_SCHEMA, year_month=TEXT)
        )
