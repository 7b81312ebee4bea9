"""Persistent trigram index for phrase search over a raw zone without a full text scan.

The index is only a pre-filter. Candidates are read from the zone and verified against their text,
so stale postings for replaced rows are harmless. Updates can therefore be append-only and written
before the rows themselves: even if a load is interrupted, every stored row is indexed.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.arguments import Day, JobRejectedError, check_phrase
from broadsheet.functions.text import TEXT_FIELDS
from broadsheet.operators import trigrams
from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.operators.matching import lowercase_search_fields, contains_phrase
from broadsheet.operators.search import (
    filter_date_range,
    in_search_date_range,
    filter_valid_searches,
)
from broadsheet.schemas import BATCH_SCHEMA, BATCH_KEY, TEXT, build_schema
from broadsheet.sources import files
from broadsheet.sources.buckets import PARTITION_KEYS, MAX_SPLIT_DEPTH, batch_hash
from broadsheet.sources.raw_zone import RawZone
from broadsheet.sources.state import JsonStateStore

# A batch and its content checksum at the time it was indexed.
BATCH_VERSION_SCHEMA = build_schema(BATCH_SCHEMA, checksum=TEXT)

# Files contain long runs sorted by trigram, which enables page skipping. Small pages reduce read amplification.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": str(8 << 20),
}


def row_locator() -> Column:
    """Pack the article ID hash above the batch hash, which identifies the row's bucket even after splits."""
    return F.shiftleft(
        F.xxhash64(F.col("article_id").cast("long")), MAX_SPLIT_DEPTH
    ).bitwiseOR(batch_hash())


@dataclass(frozen=True)
class SearchIndex:
    spark: SparkSession
    path: str
    zone: RawZone

    def exists(self) -> bool:
        """Return whether a completed build exists."""
        return bool(self._state.read())

    def folder(self) -> str:
        """Return the path of the active build. Raise ``JobRejectedError`` if the index has never been built."""
        if not self.exists():
            raise JobRejectedError("no_index", self.path)
        return f"{self.path}/{self._state.read()['build']}"

    def build(self) -> None:
        """Index the entire zone into a new directory and activate it once complete. Older builds may then expire.

        Rebuilding drops the postings of replaced, purged and archived rows.
        """
        self.zone.recover()
        rows = self.zone.read()
        build_name = f"build={uuid.uuid4().hex}"
        self._write(f"{self.path}/{build_name}", rows, self._versions_of(rows))
        self._state.update(build=build_name)

    def add(self, articles: DataFrame) -> None:
        """Index the batches in ``articles``, skipping those already indexed with the same checksum."""
        indexed_versions = files.read_parquet(
            self.spark, f"{self.folder()}/versions", BATCH_VERSION_SCHEMA
        )
        indexed_versions = indexed_versions.filter(
            F.col("batch_date").isin(
                sorted(files.collect_partition_values(articles, "batch_date"))
            )
        )
        new_versions = broadcast_if_small(
            join_null_safe(
                self._versions_of(articles),
                indexed_versions,
                BATCH_VERSION_SCHEMA.names,
                "left_anti",
            )
        )
        if not new_versions.isEmpty():
            rows = join_null_safe(articles, new_versions, BATCH_KEY, "left_semi")
            self._write(
                self.folder(),
                files.rebalance_by_partition(rows, "batch_date"),
                new_versions,
            )

    def lists(self) -> DataFrame:
        """Read all posting lists from the active build."""
        return files.read_parquet(
            self.spark, f"{self.folder()}/lists", trigrams.POSTING_SCHEMA
        )

    def candidates(self, phrases: DataFrame) -> DataFrame:
        """Return stored rows paired with each lowercase ``needle`` they may contain, reading only their buckets."""
        index_hits = broadcast_if_small(trigrams.candidates(self.lists(), phrases))
        directory = self.zone.directory_of(index_hits)
        partitions = files.collect_partitions(
            index_hits.withColumns(directory.columns(F.col("address"))), PARTITION_KEYS
        )
        rows = self.zone.read_buckets(directory, partitions).withColumn(
            "_address", row_locator()
        )
        return join_null_safe(
            rows,
            index_hits.withColumnRenamed("address", "_address"),
            ["batch_date", "_address"],
        ).drop("_address")

    def find(
        self, phrase: str, first_day: Day | None = None, last_day: Day | None = None
    ) -> DataFrame:
        """Return stored rows containing ``phrase`` within an inclusive date range. Both bounds are optional."""
        phrase_df = self.spark.range(1).select(
            F.lower(F.lit(check_phrase(phrase))).alias("needle")
        )
        return filter_date_range(
            self._mentioning(phrase_df).drop("needle"), first_day, last_day
        )

    def search(self, searches: DataFrame) -> DataFrame:
        """Match stored rows to saved searches by phrase and date range, returning each match with its ``search_id``."""
        valid_searches = filter_valid_searches(searches).select(
            "search_id", "needle", "from_date", "to_date"
        )
        matches = (
            self._mentioning(valid_searches)
            .join(valid_searches, "needle")
            .filter(in_search_date_range())
        )
        return matches.select("search_id", *self.zone.schema.names)

    def _mentioning(self, phrases: DataFrame) -> DataFrame:
        return self.candidates(phrases).filter(
            contains_phrase(F.col("needle"), lowercase_search_fields())
        )

    @property
    def _state(self) -> JsonStateStore:
        return JsonStateStore(self.spark, f"{self.path}/_state")

    def _write(self, build_path: str, rows: DataFrame, versions: DataFrame) -> None:
        files.append(
            trigrams.build_postings(rows, row_locator()),
            f"{build_path}/lists",
            ["batch_date"],
            SMALL_PAGE_OPTIONS,
        )
        files.append(files.rebalance_by_partition(versions), f"{build_path}/versions")

    def _versions_of(self, rows: DataFrame) -> DataFrame:
        checksum = F.sum(
            F.xxhash64(row_locator(), *TEXT_FIELDS).cast("decimal(38, 0)")
        ).cast("string")
        return rows.groupBy(*BATCH_SCHEMA.names).agg(checksum.alias("checksum"))
