"""Storage zones for one article table and the operations that move rows between them.

    <root>/<database>/raw_data/<table>/batch=<date>/            enriched batches
    <root>/<database>/clean_data/<table>/year=<y>/month=<m>/    the catalog table's files
    <root>/<database>/<other zone>/<table>/                     archive, indexes, rejects, reports, ledgers

Each directory belongs to one table in one database, so jobs on different tables are isolated.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.arguments import JobRejectedError, check_name
from broadsheet.operators import report
from broadsheet.operators.batches import get_batch_keys, exclude_batches
from broadsheet.operators.digests import with_running_digests
from broadsheet.operators.enrich import enrich
from broadsheet.operators.projection import conform_to_schema
from broadsheet.schemas import (
    CLEAN_ROW_SCHEMA,
    LOADED_ROW_SCHEMA,
    RAW_ROW_SCHEMA,
    build_schema,
)
from broadsheet.sources import files
from broadsheet.sources.archive import Archive
from broadsheet.sources.buckets import Directory
from broadsheet.sources.clean_table import (
    CleanTable,
    Month,
    month_partition_filter,
    collect_months,
)
from broadsheet.sources.digest_store import DigestStore
from broadsheet.sources.ledger import FetchLedger
from broadsheet.sources.raw_zone import BUCKET_BYTES, RawZone
from broadsheet.sources.report_store import ReportStore
from broadsheet.sources.safety_copies import Journal
from broadsheet.sources.search_index import SearchIndex
from broadsheet.sources.segmented_table import (
    SEGMENT_BYTES,
    ConvertedTable,
    SegmentedTable,
)
from broadsheet.sources.state import JsonStateStore

ALL_MONTHS = "all"


class ArticleStore:
    """Manage one table's storage zones. The constructor validates the names and writes nothing.

    If ``digests`` is true, rows are stored with both running digests, which grow quadratically with
    batch size; otherwise those columns are null. A new clean table uses the schema in ``columns``,
    and ``segmented`` selects the layout for incremental loads. An existing table keeps its layout
    until it is converted. ``bucket_bytes`` and ``segment_bytes`` bound how much data replacing a
    batch rewrites in the raw zone and clean table respectively.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str,
        table: str,
        *,
        digests: bool = True,
        segmented: bool = False,
        columns: StructType = CLEAN_ROW_SCHEMA,
        buckets: int | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        segment_bytes: int = SEGMENT_BYTES,
    ):
        if min(bucket_bytes, segment_bytes) < 1:
            raise JobRejectedError("bad_size", (bucket_bytes, segment_bytes))
        self.spark = spark
        self.database = check_name(database)
        self.table = check_name(table)
        self.digests = digests
        self._home = f"{root.rstrip('/')}/{self.database}"
        self._bucketing = {"buckets": buckets, "bucket_bytes": bucket_bytes}
        paths = (
            self.folder("clean_data"),
            f"{self._home}/managed",
            self.folder("added_columns"),
        )
        table_args = (spark, self.database, self.table, *paths, columns)
        self.clean, index_path = CleanTable(*table_args), self.folder("batch_index")
        self.converted = ConvertedTable(
            *(
                spark,
                self.database,
                self.table,
                self.folder("converted_data"),
                *paths[1:],
                columns,
            ),
            index_path=self.folder("converted_index"),
            segment_bytes=segment_bytes,
            former_path=self.clean.path,
        )
        self._by_month, self._layout = self.clean, JsonStateStore(
            spark, self.folder("layout")
        )
        if self._layout.read():
            self.clean = self.converted
        elif files.exists(spark, index_path) or (segmented and not self.clean.exists()):
            self.clean = SegmentedTable(
                *table_args, index_path=index_path, segment_bytes=segment_bytes
            )
        self.report = ReportStore(spark, self.folder("daily_report"))
        self.applied_responses = FetchLedger(
            spark, self.folder("applied_responses"), "response_id"
        )
        self.applied_reloads = FetchLedger(
            spark, self.folder("applied_reloads"), "reload_id"
        )
        self._unfinished = Journal(spark, self.folder("unfinished"))

    @property
    def raw(self) -> RawZone:
        """The zone of enriched, unarchived batches. It includes every table column, so a rebuild preserves them."""
        schema = self._widened(RAW_ROW_SCHEMA)
        since = self.archive.cutoff()
        return RawZone(
            self.spark,
            self.folder("raw_data"),
            **self._bucketing,
            schema=schema,
            since=since,
        )

    @property
    def archive(self) -> Archive:
        """The archive of batches moved out of the table."""
        return Archive(
            self.spark, self.folder("archive"), self._widened(LOADED_ROW_SCHEMA)
        )

    @property
    def search_index(self) -> SearchIndex:
        """The full-text index of the raw zone. Once built, it is updated on every load."""
        return SearchIndex(self.spark, self.folder("search_index"), self.raw)

    @property
    def compact_digests(self) -> DigestStore:
        """The running digests encoded as offsets. Once stored, they are updated on every load."""
        return DigestStore(self.spark, self.folder("digests"))

    def folder(self, zone: str) -> str:
        """Return this table's directory in ``zone``."""
        return f"{self._home}/{zone}/{self.table}"

    def use_converted(self) -> None:
        """Use the converted table as the clean table for this and all subsequent runs."""
        self._layout.update(converted=True)
        self.clean = self.converted
        self.clean.register()

    def idle_roots(self) -> list[str]:
        """Return the inactive layout's root paths: the original after a conversion, otherwise the conversion target."""
        return (
            self._by_month if self.clean is self.converted else self.converted
        ).roots()

    def enriched(
        self, articles: DataFrame, directory: Directory | None = None
    ) -> DataFrame:
        """Enrich rows for storage, clustering them by raw zone partition in a single shuffle.

        Shuffling first moves less data: derived columns duplicate their input, and digests repeat it many times.
        """
        partition_cols = (directory or self.raw.directory_of(articles)).columns()
        bucketed_df = articles.withColumns(partition_cols)
        if self.digests:
            return with_running_digests(
                bucketed_df, folders=list(partition_cols), derive=enrich
            ).drop(*partition_cols)
        return enrich(files.rebalance_by_partition(bucketed_df, *partition_cols)).drop(
            *partition_cols
        )

    def load(self, articles: DataFrame, batches: DataFrame | None = None) -> None:
        """Enrich ``articles`` and overwrite their batches in the raw zone.

        Pass ``batches`` to list every batch to replace, including any that are now empty. Batches
        for archived dates are replaced in the archive.
        """
        self.check_raw_zone()
        articles = conform_to_schema(articles, self._widened(LOADED_ROW_SCHEMA))
        raw = self.raw
        archive = self.archive
        batches = articles if batches is None else batches
        if self.compact_digests.zone.exists():
            self.compact_digests.write(articles, batches)
        if archive.cutoff():
            is_archived = archive.covers()
            archive.replace_batches(
                articles.filter(is_archived), batches.filter(is_archived)
            )
            articles = articles.filter(~is_archived)
            batches = batches.filter(~is_archived)
        if self.search_index.exists():
            self.search_index.add(articles)
        raw.replace_batches(self.enriched(articles, raw.make_room(articles)), batches)

    def check_raw_zone(self) -> None:
        """Reject a non-empty table with no raw zone. Treating the missing zone as empty would truncate the table."""
        if (
            not self.raw.exists()
            and self.clean.exists()
            and not self.clean.open().isEmpty()
        ):
            raise JobRejectedError("no_raw_zone", self.raw.path)

    def recover(self) -> None:
        """Recover from interrupted runs: restore the raw zone, then rebuild the affected months from it."""
        self._restore_raw_zone()
        self.clean.register()
        self._unfinished.finish(self._redo)

    @contextmanager
    def rewriting(self, months: set[Month] | None) -> Iterator[None]:
        """Record ``months`` (None for all) in the journal so that ``recover`` rebuilds them if the block fails."""
        month_keys = (
            [ALL_MONTHS]
            if months is None
            else [f"{year or ''}_{month or ''}" for year, month in months]
        )

        def write_markers(entry_dir: str) -> None:
            for key in month_keys:
                files.make_folder(self.spark, f"{entry_dir}/month={key}")

        with self._unfinished.entry(write_markers):
            yield

    def publish(self) -> None:
        """Rebuild the clean table from the whole raw zone, registering it if needed. The table can stay online."""
        self._restore_raw_zone()
        with self.rewriting(None):
            self._rebuild()
        self._unfinished.finish(lambda entry_dir: None)

    def publish_batches(self, batches: DataFrame) -> set[Month]:
        """Publish only ``batches`` from the raw zone to the clean table and return the changed months.

        New batches are appended; partitions containing existing batches are rewritten. The table must
        have been up to date before the batches were loaded. If in doubt, ``publish`` or audit it.
        """
        self.recover()
        batch_keys = get_batch_keys(batches)
        df = self.raw.read_batches(batch_keys)
        affected_partitions = self.clean.holders(batch_keys)
        months = collect_months(df) | {
            partition[:2] for partition in affected_partitions
        }
        with self.rewriting(months):
            if self.report.exists():
                self._refresh_report(df, batch_keys)
            self.clean.replace_batches(df, batch_keys, affected_partitions)
        # The days an archived batch covered before replacement are unknown, so recompute the full report.
        if (
            self.report.exists()
            and not batch_keys.filter(self.archive.covers()).isEmpty()
        ):
            self.store_report()
        return months

    def publish_months(self, months: set[Month], *, in_place: bool = False) -> None:
        """Rewrite only ``months`` of the clean table from the raw zone."""
        self.recover()
        with self.rewriting(months):
            self._rebuild_months(months, in_place)

    def report_rows(
        self,
        df: DataFrame,
        date_filter: Column | None = None,
        label: report.PeakLabelMode = "following",
    ) -> DataFrame:
        """Build an unsorted report from the table rows in ``df`` and the archived counts matching ``date_filter``."""
        archive = self.archive
        if not archive.cutoff():
            return report.report_rows(df, label=label)
        archived_counts = (
            archive.counts()
            if date_filter is None
            else archive.counts().filter(date_filter)
        )
        counts = report.compute_report_counts(df.filter(~archive.covers())).unionByName(
            archived_counts
        )
        return report.build_report_from_counts(counts, label)

    def store_report(self) -> None:
        """Write the report for the whole table. Every subsequent publish operation keeps it up to date."""
        self.report.write(self.report_rows(self.clean.read()))

    def store_digests(self, batches: DataFrame | None = None) -> None:
        """Write compact digests for ``batches`` (all by default). This format scales to any batch size."""
        self._restore_raw_zone()
        zones = (self.raw, self.archive.zone)
        is_archived = self.archive.covers()
        raw_df, archived_df = (
            zone.read() if batches is None else zone.read_batches(batches)
            for zone in zones
        )
        self.compact_digests.write(
            raw_df.select(archived_df.columns).union(archived_df.filter(is_archived)),
            batches,
        )

    def _widened(self, schema: StructType) -> StructType:
        return build_schema(
            schema,
            [
                field
                for field in self.clean.added_columns()
                if field.name not in schema.names
            ],
        )

    def _restore_raw_zone(self) -> None:
        self.check_raw_zone()
        self.raw.recover()
        self.archive.zone.recover()

    def _redo(self, entry_dir: str) -> None:
        month_keys = files.list_partition_values(self.spark, entry_dir, "month")
        if ALL_MONTHS in month_keys:
            self._rebuild()
        else:
            self._rebuild_months(
                {tuple(part or None for part in key.split("_")) for key in month_keys}
            )

    def _rebuild(self) -> None:
        self.clean.rebuild(self.raw.read())
        if self.report.exists():
            self.store_report()

    def _rebuild_months(self, months: set[Month], in_place: bool = False) -> None:
        df = self.raw.read().filter(month_partition_filter(months))
        month_keys = {f"{y}-{m}" for y, m in months if y}
        if self.report.exists():
            self.report.replace_months(
                self.report_rows(df, F.substring("date_col", 1, 7).isin(month_keys)),
                month_keys,
            )
        self.clean.replace_months(df, months, in_place=in_place)

    def _refresh_report(self, df: DataFrame, batch_keys: DataFrame) -> None:
        """Recompute the report for the days affected by replacing the batches in ``batch_keys`` with ``df``.

        This must run before the table is refreshed, because the days that lose rows can only be
        identified while the old rows are still present.
        """
        columns = ["batch_date", "date_col", "published_at", "source_id"]
        added_df = report.filter_dated(df).select(columns)
        removed_df = report.filter_dated(self.clean.rows_of_batches(batch_keys)).select(
            columns
        )
        days = files.collect_partition_values(
            removed_df.unionByName(added_df), "date_col"
        )
        months = {(day[:4], day[5:7]) for day in days}
        is_affected = F.col("date_col").isin(sorted(days))
        unchanged_df = exclude_batches(
            self.clean.read().filter(month_partition_filter(months) & is_affected),
            batch_keys,
        ).select(columns)
        self.report.replace_days(
            self.report_rows(unchanged_df.unionByName(added_df), is_affected), days
        )
