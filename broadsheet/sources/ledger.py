"""A ledger that tracks which fetch each stored batch came from.

Fetches can arrive late and out of order, and an emptied batch has no rows left to hold its fetch time.
The ledger stores it separately, so that a stale fetch never overwrites a newer one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.operators.ordering import get_latest_per_key
from broadsheet.schemas import BATCH_SCHEMA, BATCH_KEY, LONG, TIME, build_schema
from broadsheet.sources import files


@dataclass(frozen=True)
class FetchLedger:
    """A log of applied fetches. The latest ``fetched_at`` takes precedence, with ties broken by the highest id."""

    spark: SparkSession
    path: str
    id_column: str

    @property
    def schema(self) -> StructType:
        """The ledger schema: batch key, fetch timestamp and fetch id."""
        return build_schema(BATCH_SCHEMA, fetched_at=TIME, **{self.id_column: LONG})

    def in_force(self) -> DataFrame:
        """Return the latest applied fetch for each batch."""
        applied_df = files.read_parquet(self.spark, self.path, self.schema)
        return get_latest_per_key(applied_df, BATCH_KEY, ("fetched_at", self.id_column))

    def compare(self, fetches: DataFrame) -> DataFrame:
        """Flag each fetch as ``outdated`` if it is older than its batch's latest entry, or ``applied`` if it matches."""
        if not files.exists(self.spark, self.path):
            return fetches.withColumns(
                {"outdated": F.lit(False), "applied": F.lit(False)}
            )
        version = F.struct("fetched_at", self.id_column)
        latest_df = broadcast_if_small(
            self.in_force().select(*BATCH_KEY, version.alias("_in_force"))
        )
        return join_null_safe(fetches, latest_df, BATCH_KEY, "left").select(
            *fetches.columns,
            F.coalesce(version < F.col("_in_force"), F.lit(False)).alias("outdated"),
            version.eqNullSafe(F.col("_in_force")).alias("applied"),
        )

    def add(self, flagged_fetches: DataFrame) -> None:
        """Append the fetches that ``compare`` flagged as neither outdated nor applied.

        Call this after their batches are written, so that they are reapplied if a run fails in between.
        """
        new_df = flagged_fetches.filter(~F.col("outdated") & ~F.col("applied")).select(
            self.schema.names
        )
        files.append(files.rebalance_by_partition(new_df), self.path)
