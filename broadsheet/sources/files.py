"""Helpers for Parquet datasets on any Hadoop file system.

Caller-specified output paths must not already exist. Existing rows are only replaced per partition,
using Spark's overwrite mode: new rows are staged and committed once every task has succeeded, and
a partition with no remaining rows is truncated.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.schemas import DIGEST_COLUMNS
from broadsheet.session import SMALL_READ_BATCH_CONF, temporary_settings

# Spark's default timestamp encoding has no statistics, which prevents data skipping on timestamps.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# A task keeps up to this many partition writers open, and only falls back to sorting if it needs more.
# Avoiding the sort also keeps each digest next to the one it extends, which compresses well.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Digests are long and unique, so dictionary encoding and column statistics only add overhead.
DIGEST_OPTIONS = {
    f"{feature}#{column}": "false"
    for feature in ("parquet.enable.dictionary", "parquet.column.statistics.enabled")
    for column in DIGEST_COLUMNS
}

# Each digest repeats the previous one, often beyond Snappy's match window. Zstandard finds those
# matches and stores enriched rows in about a quarter of the space. Level 3 output is 10% smaller than level 1.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "3",
    **DIGEST_OPTIONS,
}

# Pages are compressed independently, and sorting by time puts other batches between a digest and the one it extends.
LONG_PAGES = {"parquet.page.size": str(8 << 20)}

# Parquet v2 delta encoding stores only the suffix after the prefix shared with the previous value, of any length.
# Every page starts with a full value, so pages must be larger than a digest.
SHARED_STARTS = {"parquet.writer.version": "PARQUET_2_0", **LONG_PAGES}

# A large batch's digests are megabytes each, so disable vectorized reads when copying rows that contain them.
ROW_BY_ROW = {"spark.sql.parquet.enableVectorizedReader": "false"}

# Name prefixes that Spark's readers ignore, and those that its writers use for staging output.
HIDDEN_PREFIXES = ("_", ".")
STAGING_PREFIXES = ("_temporary", ".spark-staging-")

BUCKET_PREFIX = "bucket_of_"
PARTITIONS_PER_BUCKET = 32

# A partition's values as they appear in its nested directory names.
PartitionValues = tuple[str, ...]


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession) -> tuple:
    """Return the Hadoop ``Path`` class and configuration, cached as the lookup takes more JVM calls than most uses."""
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and authority, so that equivalent paths compare equal."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_partition_values(spark: SparkSession, path: str, key: str) -> set[str]:
    """List the values of the ``key=value`` directories directly under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return set()
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return {
        name.removeprefix(f"{key}=") for name in names if name.startswith(f"{key}=")
    }


def list_partitions(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> set[PartitionValues]:
    """List the partitions that have a directory under ``path``."""
    if not keys:
        return {()}
    subdirs = {
        value: get_partition_path(path, keys[:1], (value,))
        for value in list_partition_values(spark, path, keys[0])
    }
    return {
        (value, *nested)
        for value, subdir in subdirs.items()
        for nested in list_partitions(spark, subdir, keys[1:])
    }


def _list_file_names(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """List the names in a directory, excluding hidden entries that Spark's readers ignore."""
    return [
        name
        for name in _list_file_names(spark, path)
        if not name.startswith(HIDDEN_PREFIXES)
    ]


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether there is a non-hidden file under ``path``, stopping at the first match."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)

    def has_file(folder) -> bool:
        visible = (
            s
            for s in fs.listStatus(folder)
            if not s.getPath().getName().startswith(HIDDEN_PREFIXES)
        )
        return any(status.isFile() or has_file(status.getPath()) for status in visible)

    return fs.exists(hadoop_path) and has_file(hadoop_path)


def list_orphaned_staging_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the staging directories left under ``path`` by applications that were killed mid-write."""
    names = _list_file_names(spark, path) if exists(spark, path) else []
    return [f"{path}/{name}" for name in names if name.startswith(STAGING_PREFIXES)]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_partition_path(
    path: str, keys: Sequence[str], partition: PartitionValues
) -> str:
    """Return a partition's directory path."""
    return "/".join(
        [path, *(f"{key}={value}" for key, value in zip(keys, partition, strict=True))]
    )


def collect_partitions(rows: DataFrame, keys: Sequence[str]) -> set[PartitionValues]:
    """Collect the distinct partitions in ``rows``. Values must not require escaping in directory names."""
    return {
        tuple(row)
        for row in rows.select(*(F.col(key).cast("string") for key in keys))
        .distinct()
        .collect()
    }


def resolve_bucket_count(
    spark: SparkSession, path: str, key: str, wanted: int | None
) -> int:
    """Return the number of buckets in each ``key=value`` partition of a table.

    The count is encoded in directory names, so the table's first write fixes it. A new table uses
    ``wanted``, or else a default that scales with the session's shuffle partitions.
    """
    for value in list_partition_values(spark, path, key):
        for name in _list_file_names(spark, get_partition_path(path, [key], (value,))):
            bucket_match = re.match(rf"{BUCKET_PREFIX}([0-9]+)=", name)
            return int(bucket_match[1]) if bucket_match else 1
    return wanted or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_PER_BUCKET, 1
    )


def bucket_columns(count: int, *hash_columns: str) -> dict[str, Column]:
    """Return the partition column that hashes rows into ``count`` buckets, keyed by name; empty for a single bucket."""
    return (
        {f"{BUCKET_PREFIX}{count}": F.pmod(F.xxhash64(*hash_columns), F.lit(count))}
        if count > 1
        else {}
    )


def collect_partition_values(rows: DataFrame, key: str) -> set[str]:
    """Collect the distinct values of a calendar column, such as day or month, as they appear in directory names."""
    return {value for (value,) in collect_partitions(rows, [key])}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema``."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset with its partition columns. Return an empty DataFrame if ``path`` does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_parquet_recursive(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Recursively read all Parquet files under ``paths``, without partition discovery."""
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    )


def _write(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    mode: str,
    as_text: bool = False,
    **options: str,
) -> None:
    has_digests = not set(DIGEST_COLUMNS).isdisjoint(rows.columns)
    with temporary_settings(
        rows.sparkSession,
        PARQUET_SETTINGS | (SHARED_STARTS | ROW_BY_ROW if has_digests else {}),
    ):
        writer = (
            rows.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
        )
        if as_text:
            writer.text(path)
        else:
            writer.options(**PARQUET_OPTIONS, **options).parquet(path)


def create(rows: DataFrame, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a new dataset partitioned by ``keys``, and read it back.

    Fails if ``path`` exists. Row order is preserved within each file if ``keys`` are the leading sort columns.
    """
    _write(rows, path, keys, "errorifexists")
    return read_parquet(rows.sparkSession, path, rows.schema)


def append(
    rows: DataFrame,
    path: str,
    keys: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Append ``rows`` to a dataset partitioned by ``keys``."""
    with temporary_settings(rows.sparkSession, UNSORTED_WRITES):
        _write(rows, path, keys, "append", **options or {})


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> None:
    """Dynamically overwrite the partitions present in ``rows``, which may be read from those same partitions."""
    if not keys:
        raise ValueError("only partitions are replaced, never a whole folder")
    with temporary_settings(rows.sparkSession, UNSORTED_WRITES | SMALL_READ_BATCH_CONF):
        _write(rows, path, keys, "overwrite", **options or {})


def replace_touched_partitions(
    rows: DataFrame, path: str, keys: Sequence[str], touched: Iterable[PartitionValues]
) -> None:
    """Like ``overwrite_partitions``, but also truncate the ``touched`` partitions that receive no rows.

    Dynamic partition overwrite alone would leave stale rows in those partitions.
    """
    spark = rows.sparkSession
    existing = {
        partition
        for partition in touched
        if exists(spark, get_partition_path(path, keys, partition))
    }
    to_truncate = existing - collect_partitions(rows, keys) if existing else set()
    overwrite_partitions(rows, path, keys)
    truncate_partitions(spark, path, keys, to_truncate)


def truncate_partitions(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    folders: Iterable[PartitionValues],
) -> None:
    """Truncate the given partitions by overwriting each with an empty partitioned write, which leaves no data files."""
    for partition_path in sorted(
        get_partition_path(path, keys, folder) for folder in folders
    ):
        if has_data_files(spark, partition_path):
            empty_df = spark.range(0).withColumn("part", F.col("id"))
            _write(
                empty_df,
                partition_path,
                ["part"],
                "overwrite",
                partitionOverwriteMode="static",
            )


def replace_single_key_partitions(
    rows: DataFrame, path: str, key: str, touched: Iterable[str]
) -> None:
    """Call ``replace_touched_partitions`` for a table with a single partition column."""
    replace_touched_partitions(rows, path, [key], [(value,) for value in touched])


def overwrite_text_partition(
    lines: DataFrame, path: str, key: str, value: str
) -> DataFrame:
    """Overwrite one partition with ``lines`` as text files, preserving their order, and read it back."""
    spark = lines.sparkSession
    partition_path = get_partition_path(path, [key], (value,))
    make_folder(spark, partition_path)
    previous_names = _list_file_names(spark, partition_path)
    with temporary_settings(spark, UNSORTED_WRITES):
        _write(
            lines.withColumn(key, F.lit(value)), path, [key], "overwrite", as_text=True
        )
    # Spark generates new file names on every write, so unchanged names mean that the input was empty.
    if previous_names == _list_file_names(spark, partition_path):
        _write(
            create_empty_df(spark, lines.schema),
            partition_path,
            (),
            "overwrite",
            as_text=True,
        )
    return spark.read.text(partition_path).select("value")


def rebalance_by_partition(rows: DataFrame, *keys: str) -> DataFrame:
    """Co-locate each output partition's rows; Spark splits partitions that are too large for one task."""
    return rows.hint("rebalance", *keys)
