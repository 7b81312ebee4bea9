"""Build digests by concatenating the cleaned texts of multiple articles.

Cleaning removes line feeds, ``~`` and ``=``, so splitting a digest on its separator recovers the
individual texts.
"""

import math
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.operators.ordering import page_number, with_positions
from broadsheet.schemas import DIGEST_COLUMNS, get_batch_key_columns
from broadsheet.session import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_parquet,
)

# Separators between texts in day digests and source digests.
DAY_SEPARATOR = "\n~\n"
SOURCE_SEPARATOR = "\n===\n"

# Grouping column (within a batch) and separator for each running digest. The day digest is much
# larger, so it is built last to avoid sorting or shuffling it.
RUNNING_DIGESTS = {
    "articles_by_source": ("source_id", SOURCE_SEPARATOR),
    "articles_by_date": ("date_col", DAY_SEPARATOR),
}

DIGEST_ORDER = ("published_at", "url", "article_clean")
CHUNK_SIZE = 100

# Target digest output per task. A batch that exceeds it, or has more than SHARD_SIZE rows, is
# sharded across tasks.
TASK_BYTES = 128 << 20
SHARD_SIZE = 1_000
SEPARATOR_BYTES = len(SOURCE_SEPARATOR)

# A batch's earlier texts are replicated to each shard, so cap byte-based sharding at enough to saturate the cores.
SHARDS_PER_CORE = 4


def with_running_digests(
    enriched: DataFrame,
    digest_cols: Collection[str] = DIGEST_COLUMNS,
    *,
    folders: Sequence[str] = (),
    share_size: int = SHARD_SIZE,
    task_bytes: int = TASK_BYTES,
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add digests of the texts in each row's batch and group published at or before that row.

    Rows with equal timestamps get the same digest. Null texts are skipped; an empty digest is ``''``.
    A group of n rows inherently produces about n^2/2 texts, so digests are scoped to one batch
    (one page of results). For entire days or sources, use ``build_digest_chunks``.

    Spark sizes tasks by their input, but digests are many times larger, so a first pass estimates each
    batch's output to choose the partition count. Batches within the size limits are shuffled once for
    all ``digest_cols``. ``folders`` lists output partition columns determined by the batch; the data
    is range-partitioned on them so that a partitioned write produces few files.
    To reduce shuffle size, pass unenriched rows and enrich them in ``derive``, which runs after the shuffle.
    """
    requested_cols = [
        digest_col for digest_col in RUNNING_DIGESTS if digest_col in digest_cols
    ]
    key_cols = [*folders, *get_batch_key_columns(enriched.columns)]
    df = enriched.drop(*requested_cols)
    batch_hash = F.xxhash64(*get_batch_key_columns(df.columns)).alias("_batch")
    batch_sizes = df.groupBy(batch_hash).agg(
        F.count("*").alias("rows"), _text_bytes("content").alias("bytes")
    )
    estimated_bytes = F.col("rows") * F.col("bytes") / 2 * len(requested_cols)
    is_large = (F.col("rows") > share_size) | (estimated_bytes > task_bytes)
    metric_exprs = {
        "ordinary": F.sum(F.when(~is_large, estimated_bytes)),
        "large": F.sum(F.when(is_large, estimated_bytes)),
    }
    batch_sizes, metrics = checkpoint_with_metrics(batch_sizes, **metric_exprs)

    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil((metrics["ordinary"] or 0) / task_bytes), num_cores)

    large_batches = None
    if metrics["large"] is not None:
        large_keys = broadcast_if_small(batch_sizes.filter(is_large).select("_batch"))
        with_batch_hash = df.select("*", batch_hash)
        df, large_batches = (
            join_null_safe(with_batch_hash, large_keys, ["_batch"], how).drop("_batch")
            for how in ("left_anti", "left_semi")
        )
        large_batches = derive(large_batches).drop(*requested_cols)
    df = derive(
        (df.repartitionByRange if folders else df.repartition)(
            num_partitions, *key_cols
        )
    ).drop(*requested_cols)
    for digest_col in requested_cols:
        df = _with_windowed_digest(df, key_cols, digest_col)
    if large_batches is None:
        return df

    shard_bytes = max(task_bytes, metrics["large"] / (SHARDS_PER_CORE * num_cores))
    return df.unionByName(
        _with_sharded_digests(large_batches, requested_cols, share_size, shard_bytes)
    )


def _text_bytes(text_col: str) -> Column:
    return F.sum(
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("double") + SEPARATOR_BYTES
    )


def _with_windowed_digest(
    df: DataFrame, key_cols: Sequence[str], digest_col: str
) -> DataFrame:
    """Add ``digest_col`` by collecting each group's sorted texts once and taking a prefix for each row."""
    group_col, separator = RUNNING_DIGESTS[digest_col]
    window = Window.partitionBy(*key_cols, group_col)
    unbounded_window = window.orderBy(*DIGEST_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count = (
        F.count("article_clean").over(window.orderBy("published_at")).cast("int")
    )
    texts = F.collect_list("article_clean").over(unbounded_window)
    digest = F.array_join(F.slice(texts, 1, F.col("_so_far")), separator)
    return (
        df.withColumn("_so_far", running_count)
        .withColumn(digest_col, digest)
        .drop("_so_far")
    )


def _with_sharded_digests(
    df: DataFrame, digest_cols: Sequence[str], share_size: int, shard_bytes: float
) -> DataFrame:
    """Shard each batch by time range and build all of a shard's digests in one task.

    Running digests are prefixes of their group's full digest. Each shard receives the longest prefix
    it needs once, and each row takes a substring of it. This avoids shuffling or sorting rows with
    their digests, and keeps rows with common digest prefixes adjacent in the output.
    """
    if not digest_cols:
        return df
    # Materialize the row ids so that shard assignment is stable across task retries.
    id_exprs = {
        "_row": F.monotonically_increasing_id(),
        "_batch": F.to_json(F.struct(*get_batch_key_columns(df.columns))),
    }
    members = materialize_to_parquet(df.withColumns(id_exprs))
    group_cols = [
        RUNNING_DIGESTS[digest_col][0] for digest_col in reversed(digest_cols)
    ]
    assignments, num_shards = _assign_shards(
        members, group_cols, share_size, shard_bytes / len(digest_cols) * 2
    )
    for digest_col in digest_cols:
        assignments = join_null_safe(
            assignments,
            _compute_end_offsets(members, digest_col),
            ["_batch", RUNNING_DIGESTS[digest_col][0], "published_at"],
        )
    assignments = materialize_to_parquet(assignments)

    prefixes = reduce(
        DataFrame.unionAll,
        (
            _build_digest_prefixes(members, assignments, digest_col)
            for digest_col in digest_cols
        ),
    )
    prefixes = prefixes.repartitionById(num_shards, "_share").groupBy("_share")
    prefixes = prefixes.agg(
        F.map_from_entries(F.collect_list(F.struct("_group", "_text"))).alias("_texts")
    )

    end_cols = [f"_end_{digest_col}" for digest_col in digest_cols]
    sharded = members.join(
        assignments.select("_row", "_share", *end_cols), "_row"
    ).repartitionById(num_shards, "_share")
    # Spark optimizes away a plain sort before a join, but preserves a window's sort.
    sort_window = (
        Window.partitionBy("_share")
        .orderBy(*group_cols, "published_at")
        .rowsBetween(0, 0)
    )
    sharded = sharded.withColumns(
        {end_col: F.first(end_col).over(sort_window) for end_col in end_cols}
    )
    digests = (
        F.substring(F.col("_texts")[_group_key(digest_col)], 1, F.col(end_col))
        .cast("string")
        .alias(digest_col)
        for digest_col, end_col in zip(digest_cols, end_cols)
    )
    return sharded.join(prefixes.hint("merge"), "_share").select(*df.columns, *digests)


def _assign_shards(
    members: DataFrame, group_cols: Sequence[str], share_size: int, byte_budget: float
) -> tuple[DataFrame, int]:
    """Return each row's shard id (``_share``), numbered across all batches, and the total shard count.

    A shard has at most ``share_size`` rows. Its row count times its batch's text bytes is capped at about ``byte_budget``.
    """
    shards_by_bytes = F.count("*") * _text_bytes("article_clean") / byte_budget
    num_shards = F.ceil(
        F.least(F.greatest(F.count("*") / share_size, shards_by_bytes), F.count("*"))
    )
    counts = members.groupBy("_batch").agg(
        F.count("*").alias("_rows"), num_shards.alias("_shares")
    )
    counts = checkpoint(
        counts.withColumn("_last", F.sum("_shares").over(Window.orderBy("_batch")))
    )
    ranked = with_positions(
        members.select("_row", "_batch", *group_cols, "published_at"),
        ["published_at"],
        ["_batch"],
    )
    shard_in_batch = F.call_function(
        "div", (F.col("position") - 1) * F.col("_shares"), F.col("_rows")
    )
    shard_id = (
        (F.col("_last") - F.col("_shares") + shard_in_batch).cast("int").alias("_share")
    )
    assignments = join_null_safe(ranked, broadcast_if_small(counts), ["_batch"])
    return (
        assignments.select("_row", "_batch", *group_cols, "published_at", shard_id),
        counts.agg(F.max("_last")).first()[0] or 1,
    )


def _group_key(digest_col: str) -> Column:
    return F.concat_ws(":", F.lit(digest_col), RUNNING_DIGESTS[digest_col][0])


def _compute_end_offsets(members: DataFrame, digest_col: str) -> DataFrame:
    """Compute the byte length of ``digest_col`` for each batch, group and ``published_at``."""
    group_col, separator = RUNNING_DIGESTS[digest_col]
    added_bytes = F.sum(F.octet_length("article_clean") + len(separator)).alias(
        "_added"
    )
    cumulative_bytes = F.sum("_added").over(
        Window.partitionBy("_batch", group_col).orderBy("published_at")
    )
    end_offset = (
        F.greatest(cumulative_bytes - len(separator), F.lit(0))
        .cast("int")
        .alias(f"_end_{digest_col}")
    )
    return (
        members.groupBy("_batch", group_col, "published_at")
        .agg(added_bytes)
        .select("_batch", group_col, "published_at", end_offset)
    )


def _build_digest_prefixes(
    members: DataFrame, assignments: DataFrame, digest_col: str
) -> DataFrame:
    """Build the longest prefix of ``digest_col`` needed by each shard and group, as binary."""
    group_col, separator = RUNNING_DIGESTS[digest_col]
    sorted_texts = F.sort_array(F.collect_list(F.struct(*DIGEST_ORDER)))[
        "article_clean"
    ]
    full_digests = members.filter(F.col("article_clean").isNotNull()).groupBy(
        "_batch", group_col
    )
    full_digests = full_digests.agg(
        F.array_join(sorted_texts, separator).cast("binary").alias("_whole")
    )
    max_offsets = assignments.groupBy("_batch", group_col, "_share").agg(
        F.max(f"_end_{digest_col}").alias("_reach")
    )
    prefix = F.substring(F.coalesce("_whole", F.lit(b"")), 1, F.col("_reach")).alias(
        "_text"
    )
    joined = join_null_safe(
        max_offsets, full_digests.hint("merge"), ["_batch", group_col], "left"
    )
    return joined.select("_share", _group_key(digest_col).alias("_group"), prefix)


def build_digest_chunks(
    enriched: DataFrame, group_col: str, separator: str, piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Concatenate each group's texts in ``DIGEST_ORDER`` into numbered chunks of up to ``piece_size`` texts.

    Output size is linear in the input, and no task or value has to hold an entire group.
    """
    texts = enriched.filter(F.col("content").isNotNull()).select(
        group_col, *DIGEST_ORDER
    )
    numbered = with_positions(texts, DIGEST_ORDER, [group_col])
    sorted_entries = F.sort_array(F.collect_list(F.struct("position", "article_clean")))
    return numbered.groupBy(
        group_col, page_number("position", piece_size).alias("piece")
    ).agg(
        F.count("*").alias("texts"),
        F.array_join(sorted_entries.getField("article_clean"), separator).alias(
            "digest"
        ),
    )


def build_day_digests(enriched: DataFrame, piece_size: int = CHUNK_SIZE) -> DataFrame:
    """Build a chunked digest per day across all batches. Rows with a null ``published_at`` are excluded."""
    dated = enriched.filter(F.col("published_at").isNotNull())
    return build_digest_chunks(dated, "date_col", DAY_SEPARATOR, piece_size)


def build_source_digests(
    enriched: DataFrame, piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Build a chunked digest per source over its full history. Null source ids form one group."""
    return build_digest_chunks(enriched, "source_id", SOURCE_SEPARATOR, piece_size)
