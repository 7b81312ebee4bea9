"""The clean table: an external catalog table over Parquet files partitioned by year and month.

Each partition has two locations: its primary directory and one of the same name under ``_standby``. To
replace it, new rows are written to the inactive location, and the catalog is then switched to that location.
The swap is atomic per partition, so readers never see a partial write if a job fails. In-flight queries
can finish because the old files are retained until the next replacement overwrites them.
The active location is persisted alongside the data, for sessions that register the table later.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.arguments import JobRejectedError, check_name
from broadsheet.operators.batches import (
    get_batch_keys,
    filter_to_batches,
    exclude_batches,
)
from broadsheet.operators.projection import find_new_columns
from broadsheet.schemas import (
    CLEAN_ROW_SCHEMA,
    MONTH_SCHEMA,
    PUBLISHED_SCHEMA,
    API_FIELD_NAMES,
    TEXT,
    build_schema,
)
from broadsheet.session import temporary_settings
from broadsheet.sources import files
from broadsheet.sources.state import JsonStateStore

# (yyyy, MM). Rows without a published time go to the partition (None, None).
Month = tuple[str | None, str | None]

# A table's partition column values, starting with year and month.
Partition = tuple[str | None, ...]

# Repartitions and sorts rows for a write.
Layout = Callable[[DataFrame], DataFrame]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
STANDBY_DIR = "_standby"
UNSTORED_COLUMNS = ("id", "name")


def collect_months(rows: DataFrame) -> set[Month]:
    """Collect the distinct months in ``rows``."""
    return {tuple(row) for row in rows.select(MONTH_SCHEMA.names).distinct().collect()}


def month_partition_filter(months: Iterable[Month]) -> Column:
    """Build a predicate on the partition columns only, so that Spark can prune other months."""
    months_by_year: dict[str | None, list[str | None]] = {}
    for year, month in months:
        months_by_year.setdefault(year, []).append(month)
    predicates = [
        (
            F.col("year").isNull()
            if year is None
            else (F.col("year") == year) & F.col("month").isin(month_values)
        )
        for year, month_values in months_by_year.items()
    ]
    return reduce(operator.or_, predicates, F.lit(False))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def folder_of(partition: Partition) -> files.PartitionValues:
    """Return a partition's values as they appear in directory names."""
    return tuple(value or NULL_PARTITION for value in partition)


def list_stored_partitions(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> set[Partition]:
    """List the partitions that have a directory under ``path``."""
    folders = files.list_partitions(spark, path, keys)
    return {
        tuple(None if value == NULL_PARTITION else value for value in folder)
        for folder in folders
    }


@dataclass(frozen=True)
class CleanTable:
    """An external table with the ``declared`` columns plus any added through schema evolution.

    Added columns are recorded separately at ``columns_path``, so the schema survives the loss of the data files.
    """

    KEYS: ClassVar[tuple[str, ...]] = tuple(MONTH_SCHEMA.names)

    spark: SparkSession
    database: str
    table: str
    path: str
    database_path: str
    columns_path: str
    declared: StructType = CLEAN_ROW_SCHEMA

    @property
    def name(self) -> str:
        """The table's validated and quoted SQL identifier."""
        return f"`{check_name(self.database)}`.`{check_name(self.table)}`"

    def exists(self) -> bool:
        """Return whether the table was ever published, even if it is not in this session's catalog."""
        return files.exists(self.spark, self.path)

    def roots(self) -> list[str]:
        """Return the primary and standby root paths."""
        return [self._root(False), self._root(True)]

    def register(self) -> None:
        """Create the database and table if they do not exist, and sync columns and partitions.

        Missing columns are added to an existing table. A table of the same name at another location is
        rejected, so that no job can overwrite its files. So is one with a conflicting column type.
        """
        name = self.name
        sql = self.spark.sql
        schema = self.schema()
        location = files.qualify_path(self.spark, self.path)
        if self.spark.catalog.tableExists(name):
            if not self._is_registered_at(self.path):
                raise JobRejectedError(
                    "table_conflict", f"{name} exists and is not stored at {location}"
                )
            if missing_columns := find_new_columns(self.read().schema, schema):
                sql(f"ALTER TABLE {name} ADD COLUMNS ({missing_columns.toDDL()})")
        else:
            database_location = _quote_sql_string(
                files.qualify_path(self.spark, self.database_path)
            )
            sql(
                f"CREATE DATABASE IF NOT EXISTS `{check_name(self.database)}` LOCATION {database_location}"
            )
            sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({', '.join(self.KEYS)}) LOCATION {_quote_sql_string(location)}"
            )
        files.make_folder(self.spark, self.path)
        self.sync_partitions()

    def unregister(self) -> None:
        """Drop the table from the catalog. Its files are retained, so ``register`` can restore it."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def schema(self) -> StructType:
        """Return the full expected schema: declared, added and partition columns."""
        partition_fields = {
            key: TEXT for key in self.KEYS if key not in self.declared.names
        }
        return build_schema(self.declared, self.added_columns(), **partition_fields)

    def added_columns(self) -> StructType:
        """Return the columns added beyond the declared schema."""
        return find_new_columns(self.declared, self._gained())

    def add_columns(self, incoming_schema: StructType) -> list[str]:
        """Add any new columns in ``incoming_schema`` to the table and return their names.

        Existing files are not rewritten, so their rows read as null in the new columns. Type changes are rejected first.
        """
        new_columns = find_new_columns(self.schema(), incoming_schema)
        if new_columns:
            JsonStateStore(self.spark, self.columns_path).update(
                **build_schema(self._gained(), new_columns).jsonValue()
            )
            self.register()
        return new_columns.names

    def create_service_view(self, view_name: str) -> None:
        """Create a view exposing the published columns under their API field names, unless it already exists."""
        names = [*PUBLISHED_SCHEMA.names, *MONTH_SCHEMA.names]
        select_list = ", ".join(
            f"`{name}` AS `{API_FIELD_NAMES.get(name, name)}`" for name in names
        )
        qualified_name = f"`{check_name(self.database)}`.`{check_name(view_name)}`"
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {qualified_name} AS SELECT {select_list} FROM {self.name}"
        )

    def sync_partitions(self) -> None:
        """Register partitions missing from the catalog, and drop those whose directory no longer exists."""
        on_standby = self._on_standby()
        # A full repair would also add the primary directories of standby partitions, which resets them in some catalogs.
        self.spark.sql(
            f"MSCK REPAIR TABLE {self.name} {'DROP' if on_standby else 'SYNC'} PARTITIONS"
        )
        if on_standby:
            unregistered = (
                list_stored_partitions(self.spark, self.path, self.KEYS)
                - self._listed()
            )
            clauses = (
                f"{self._spec(p)} LOCATION {self._location(p, on_standby)}"
                for p in unregistered | on_standby
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def partitions(self) -> DataFrame:
        """Return the values of every partition registered in the catalog."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name}")
        values = F.str_to_map("partition", F.lit("/"), F.lit("="))
        return partitions_df.select(
            *(
                F.nullif(values[key], F.lit(NULL_PARTITION)).alias(key)
                for key in self.KEYS
            )
        )

    def months(self) -> set[Month]:
        """Return the months registered in the catalog."""
        return {partition[:2] for partition in self._listed()}

    def size_of(self, partition: Partition) -> int:
        """Return the size in bytes of a partition's active files."""
        return files.get_size_bytes(
            self.spark, self._place(partition, partition in self._on_standby())
        )

    def versions(self) -> dict[Month, int]:
        """Return a hash of each month's file names, which change on every write. No files are opened."""
        on_standby = self._on_standby()
        paths = [
            self._place(partition, partition in on_standby)
            for partition in self._listed()
        ]
        if not paths:
            return {}
        values = (
            F.regexp_extract("path", f".*/{key}=([^/]*)/", 1)
            for key in MONTH_SCHEMA.names
        )
        keys = [
            F.nullif(value, F.lit(NULL_PARTITION)).alias(key)
            for value, key in zip(values, MONTH_SCHEMA.names)
        ]
        rel_path = F.substring_index("path", "/", -1 - len(self.KEYS))
        hashes_df = (
            self.spark.read.format("binaryFile")
            .load(paths)
            .groupBy(keys)
            .agg(F.bit_xor(F.xxhash64(rel_path)))
        )
        return {(year, month): version for year, month, version in hashes_df.collect()}

    def open(self) -> DataFrame:
        """Register the table in this session and read it. Raise ``JobRejectedError`` if it does not exist."""
        if not self.exists():
            raise JobRejectedError("no_table", self.path)
        self.register()
        return self.read()

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def read_month(self, year: str, month: str) -> DataFrame:
        """Read one month. Partition pruning avoids listing or scanning the others."""
        return self.read().filter(month_partition_filter([(year, month)]))

    def rows_of_batches(self, batch_keys: DataFrame) -> DataFrame:
        """Read the rows of the given batches, skipping files that contain only other batch dates."""
        dates = [row[0] for row in batch_keys.select("batch_date").distinct().collect()]
        return filter_to_batches(
            self.read().filter(F.col("batch_date").isin(dates)), batch_keys
        )

    def holders(self, batch_keys: DataFrame) -> set[Partition]:
        """Return the partitions that contain rows of the given batches."""
        return self._partitions_of(self.rows_of_batches(batch_keys))

    def append(self, rows: DataFrame) -> None:
        """Append enriched rows to the table."""
        self.register()
        self._append(self._placed(rows))

    def rebuild(self, rows: DataFrame) -> None:
        """Fully refresh the table from enriched ``rows`` while it stays readable. No other table is affected."""
        self.register()
        self._replace(self._placed(rows), self._listed())

    def replace_months(
        self,
        rows: DataFrame,
        months: set[Month],
        *,
        in_place: bool = False,
        layout: Layout | None = None,
    ) -> None:
        """Overwrite the months present in ``rows``, and drop any of ``months`` that receive no rows.

        Rows arrive grouped by batch date, and so roughly by month, and need no shuffle or sort. An
        ``in_place`` overwrite retains no old files, but readers may briefly find those months missing.
        ``layout`` distributes rows across files. It is applied last, so that it processes each row only once.
        """
        self._replace(
            self._placed(rows),
            {p for p in self._listed() if p[:2] in months},
            in_place,
            layout,
        )

    def replace_batches(
        self,
        rows: DataFrame,
        batch_keys: DataFrame,
        affected_partitions: set[Partition],
    ) -> None:
        """Replace the batches in ``batch_keys`` with ``rows``.

        Only ``affected_partitions``, which currently contain them, are rewritten. Rows for other partitions are appended.
        """
        rows = self._placed(rows)
        is_affected = self._within(affected_partitions)
        if affected_partitions:
            retained_df = self._stored(
                exclude_batches(self.read().filter(is_affected), batch_keys)
            )
            self._replace(
                retained_df.unionByName(
                    rows.filter(is_affected), allowMissingColumns=True
                ),
                affected_partitions,
            )
        self._append(rows.filter(~is_affected.eqNullSafe(True)))

    def forget(self, is_erased: Column) -> None:
        """Purge every batch with a row matching ``is_erased`` from the inactive versions of partitions."""
        on_standby = self._on_standby()
        reader = self.spark.read.schema(self.read().schema)
        for use_standby, inactive in (
            (False, on_standby),
            (
                True,
                list_stored_partitions(self.spark, self._root(True), self.KEYS)
                - on_standby,
            ),
        ):
            paths = [
                path
                for p in inactive
                if files.has_data_files(self.spark, path := self._place(p, use_standby))
            ]
            if not paths:
                continue
            old_df = (
                reader.option("basePath", self._root(use_standby))
                .parquet(*paths)
                .drop(*UNSTORED_COLUMNS)
            )
            if affected := self._partitions_of(old_df.filter(is_erased)):
                retained_df = exclude_batches(
                    old_df.filter(self._within(affected)),
                    get_batch_keys(old_df.filter(is_erased)),
                )
                output_df = retained_df.fillna(NULL_PARTITION, self.KEYS)
                files.replace_touched_partitions(
                    output_df,
                    self._root(use_standby),
                    self.KEYS,
                    map(folder_of, affected),
                )

    def _is_registered_at(self, path: str) -> bool:
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        }
        location = details.get("Location")
        return bool(location) and files.qualify_path(
            self.spark, location
        ) == files.qualify_path(self.spark, path)

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Project enriched rows to the stored columns, including all partition columns."""
        return self._stored(rows)

    def _within(self, partitions: set[Partition]) -> Column:
        return month_partition_filter(partitions)

    def _stored(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            [
                n
                for n in self.read().columns
                if n in rows.columns and n not in UNSTORED_COLUMNS
            ]
        )

    def _partitions_of(self, rows: DataFrame) -> set[Partition]:
        return {tuple(row) for row in rows.select(*self.KEYS).distinct().collect()}

    def _listed(self) -> set[Partition]:
        return {tuple(row) for row in self.partitions().collect()}

    def _append(self, rows: DataFrame) -> None:
        self._write(files.append, rows, self._on_standby())
        self.sync_partitions()

    def _replace(
        self,
        rows: DataFrame,
        to_replace: set[Partition],
        in_place: bool = False,
        layout: Layout | None = None,
    ) -> None:
        def overwrite(df: DataFrame, root: str, keys: Sequence[str]) -> None:
            with temporary_settings(self.spark, files.LONG_PAGES if layout else {}):
                files.overwrite_partitions(layout(df) if layout else df, root, keys)

        registered = self._listed()
        on_standby = self._on_standby()
        incoming = self._partitions_of(rows) if registered else set()
        to_swap = set() if in_place else incoming & registered
        # A failed run may have recorded a swap without applying it. Apply it now so no reader uses the write location.
        self._point(incoming & registered, on_standby)
        self._write(overwrite, rows, (on_standby ^ to_swap) & incoming)
        if to_swap:
            self._state.update(standby=list(on_standby ^ to_swap))
            self._point(to_swap, on_standby ^ to_swap)
        self._drop(to_replace - incoming)
        self.sync_partitions()

    def _write(
        self, write_fn: Callable, rows: DataFrame, on_standby: set[Partition]
    ) -> None:
        if on_standby:
            write_fn(rows.filter(self._within(on_standby)), self._root(True), self.KEYS)
            rows = rows.filter(~self._within(on_standby).eqNullSafe(True))
        write_fn(rows, self._root(False), self.KEYS)

    def _point(self, partitions: set[Partition], on_standby: set[Partition]) -> None:
        for partition in sorted(partitions, key=folder_of):
            location = self._location(partition, on_standby)
            self.spark.sql(
                f"ALTER TABLE {self.name} {self._spec(partition)} SET LOCATION {location}"
            )

    def _drop(self, partitions: set[Partition]) -> None:
        """Drop partitions, redirecting readers first. Truncate each primary directory, or a sync would restore it."""
        if not partitions:
            return
        on_standby = self._on_standby()
        nulls = ", ".join(
            "NULL" for name in self.read().columns if name not in self.KEYS
        )
        empty_location = _quote_sql_string(
            files.qualify_path(self.spark, f"{self.path}/_no_rows")
        )
        for spec in map(self._spec, partitions):
            self.spark.sql(
                f"ALTER TABLE {self.name} {spec} SET LOCATION {empty_location}"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {spec} SELECT {nulls} WHERE false"
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {spec}")
        if on_standby & partitions:
            self._state.update(standby=list(on_standby - partitions))

    @property
    def _state(self) -> JsonStateStore:
        return JsonStateStore(self.spark, f"{self.path}/_state")

    def _gained(self) -> StructType:
        return StructType.fromJson(
            {"fields": []} | JsonStateStore(self.spark, self.columns_path).read()
        )

    def _on_standby(self) -> set[Partition]:
        return set(map(tuple, self._state.read().get("standby", [])))

    def _root(self, use_standby: bool) -> str:
        return f"{self.path}/{STANDBY_DIR}" if use_standby else self.path

    def _place(self, partition: Partition, use_standby: bool) -> str:
        return files.get_partition_path(
            self._root(use_standby), self.KEYS, folder_of(partition)
        )

    def _location(self, partition: Partition, on_standby: set[Partition]) -> str:
        return _quote_sql_string(
            files.qualify_path(
                self.spark, self._place(partition, partition in on_standby)
            )
        )

    def _spec(self, partition: Partition) -> str:
        return f"PARTITION ({', '.join(f'{k} = {_quote_sql_string(v)}' for k, v in zip(self.KEYS, folder_of(partition)))})"
