"""Encode running digests as offsets, so storage grows linearly rather than quadratically.

Every running digest in a group is a prefix of the group's full digest. It is therefore enough to
store the start offset of each article's text and the end offset of its digest. Computing these never
materializes the full digest, so it may exceed the size limit of a single value.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.operators.digests import DIGEST_ORDER, RUNNING_DIGESTS, TASK_BYTES
from broadsheet.operators.joins import (
    join_null_safe,
    broadcast_if_small,
    split_hot_keys,
)
from broadsheet.operators.scans import with_preceding_aggregates, total
from broadsheet.schemas import (
    BATCH_SCHEMA,
    BATCH_KEY,
    DIGEST_COLUMNS,
    LONG,
    REQUEST_ID,
    TEXT,
    TIME,
    build_schema,
)
from broadsheet.session import checkpoint, checkpoint_with_metrics

# Character offset columns per digest: the start of the article's text and the end of its running digest.
OFFSET_COLUMNS = {
    "articles_by_date": ("date_start", "date_end"),
    "articles_by_source": ("source_start", "source_end"),
}

# Schema of the digest input rows. Duplicates are stored as one row with a count.
MEMBER_SCHEMA = build_schema(
    BATCH_SCHEMA,
    request_id=LONG,
    article_id=LONG,
    date_col=TEXT,
    source_id=TEXT,
    published_at=TIME,
    url=TEXT,
    article_clean=TEXT,
)
BATCH_COLUMNS = (*BATCH_KEY, REQUEST_ID)
MEMBER_ORDER = (*DIGEST_ORDER, "article_id")

MAX_WINDOW_ROWS = 100_000
CHUNK_CHARS = 1 << 20


def with_offsets(
    members: DataFrame,
    partition_cols: Sequence[str] = (),
    max_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Deduplicate ``members`` and add ``copies`` and all ``OFFSET_COLUMNS``. Null texts get null start offsets.

    Batches of up to ``max_rows`` need one shuffle, range-partitioned by ``partition_cols`` and batch key.
    Larger batches are split across tasks.
    """
    key_cols = [*partition_cols, *BATCH_COLUMNS]
    small_batches, large_batches = split_hot_keys(members, BATCH_COLUMNS, max_rows)
    df = _deduplicate_with_counts(
        small_batches.repartitionByRange(*partition_cols, *BATCH_KEY)
    )
    for digest_col, (group_col, separator) in RUNNING_DIGESTS.items():
        window = Window.partitionBy(*key_cols, group_col)
        total_length = F.sum(_span_length(separator))
        preceding_length = total_length.over(
            window.orderBy(*MEMBER_ORDER)
        ) - _span_length(separator)
        df = df.withColumns(
            _offset_columns(
                digest_col,
                preceding_length,
                total_length.over(window.orderBy("published_at")),
            )
        )
    if large_batches is None:
        return df

    large_batches = _deduplicate_with_counts(large_batches)
    for digest_col, (group_col, separator) in RUNNING_DIGESTS.items():
        timestamp_key = [*key_cols, group_col, "published_at"]
        with_spans = checkpoint(
            large_batches.withColumn("_span", _span_length(separator))
        )
        prefix_sums = checkpoint(
            with_preceding_aggregates(
                with_spans, timestamp_key[:-1], MEMBER_ORDER, _before=total("_span")
            )
        )
        end_offsets = prefix_sums.groupBy(timestamp_key).agg(
            F.max(F.col("_before") + F.col("_span")).alias("_through")
        )
        joined = join_null_safe(prefix_sums, end_offsets, timestamp_key).withColumns(
            _offset_columns(digest_col, F.col("_before"), F.col("_through"))
        )
        large_batches = joined.drop("_span", "_before", "_through")
    return df.unionByName(large_batches)


def _deduplicate_with_counts(members: DataFrame) -> DataFrame:
    return members.groupBy(members.columns).agg(F.count("*").alias("copies"))


def _span_length(separator: str) -> Column:
    """Return the number of characters an article's copies add to a digest, including a separator after each."""
    return F.coalesce(
        F.col("copies") * (F.length("article_clean") + len(separator)), F.lit(0)
    )


def _offset_columns(
    digest_col: str, preceding_length: Column, cumulative_length: Column
) -> dict[str, Column]:
    (start_col, end_col), separator = (
        OFFSET_COLUMNS[digest_col],
        RUNNING_DIGESTS[digest_col][1],
    )
    return {
        start_col: F.when(F.isnotnull("article_clean"), preceding_length),
        end_col: F.greatest(cumulative_length - len(separator), F.lit(0)),
    }


def concat_ordered(sort_key: Column, text: Column) -> Column:
    """Return an aggregate that concatenates ``text`` in ascending ``sort_key`` order."""
    entries = F.collect_list(F.struct(sort_key.alias("place"), text.alias("text")))
    return F.array_join(F.sort_array(entries)["text"], "")


def rebuild_digests(
    stored: DataFrame, selected: DataFrame, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Rebuild both digests as complete strings for the ``selected`` subset of ``stored``, keyed by ``article_id``.

    Each batch is co-located in one task, which slices digests from each group's full digest to avoid shuffling
    them. Batches exceeding ``MAX_WINDOW_ROWS`` rows or ``task_bytes`` of output are rebuilt from chunks.
    """
    batch_hash = F.xxhash64(*BATCH_COLUMNS).alias("_batch")
    end_offsets = [F.col(end_col) for _, end_col in OFFSET_COLUMNS.values()]
    is_selected = F.col("_chosen").isNotNull()
    selected_ids = broadcast_if_small(
        selected.select("article_id", F.lit(True).alias("_chosen")).distinct()
    )
    df = join_null_safe(
        stored.select("*", batch_hash), selected_ids, ["article_id"], "left"
    )
    estimated_bytes = F.sum(
        F.when(is_selected, sum(end_offsets)).cast("double")
    ) + F.max(sum(end_offsets))
    batch_sizes = df.groupBy("_batch").agg(
        F.count("*").alias("rows"), F.coalesce(estimated_bytes, F.lit(0)).alias("bytes")
    )
    is_large = (F.col("rows") > MAX_WINDOW_ROWS) | (F.col("bytes") > task_bytes)
    metric_exprs = {
        "bytes": F.sum(F.when(~is_large, F.col("bytes"))),
        "large": F.bool_or(is_large),
    }
    batch_sizes, metrics = checkpoint_with_metrics(batch_sizes, **metric_exprs)
    num_partitions = max(
        math.ceil((metrics["bytes"] or 0) / task_bytes),
        stored.sparkSession.sparkContext.defaultParallelism,
    )
    if not metrics["large"]:
        return _rebuild_from_full_digests(df, num_partitions)

    large_keys = broadcast_if_small(batch_sizes.filter(is_large).select("_batch"))
    large_inputs = (
        join_null_safe(
            input_df.select("*", batch_hash), large_keys, ["_batch"], "left_semi"
        )
        for input_df in (stored, selected)
    )
    return _rebuild_from_full_digests(
        join_null_safe(df, large_keys, ["_batch"], "left_anti"), num_partitions
    ).unionByName(_rebuild_from_chunks(*large_inputs))


def _rebuild_from_full_digests(df: DataFrame, num_partitions: int) -> DataFrame:
    df = df.repartition(num_partitions, *BATCH_COLUMNS)
    for digest_col, (group_col, separator) in RUNNING_DIGESTS.items():
        start, end = map(F.col, OFFSET_COLUMNS[digest_col])
        window = Window.partitionBy(*BATCH_COLUMNS, group_col).orderBy(start)
        repeated_text = F.repeat(
            F.concat("article_clean", F.lit(separator)), F.col("copies").cast("int")
        )
        texts = F.collect_list(repeated_text).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        digest = F.substring(F.array_join(texts, ""), 1, end.cast("int"))
        df = df.withColumn(digest_col, F.when(F.col("_chosen"), digest))
    return df.filter("_chosen").select("article_id", *DIGEST_COLUMNS)


def _rebuild_from_chunks(stored: DataFrame, selected: DataFrame) -> DataFrame:
    rebuilt = selected.select("article_id")
    for digest_col in DIGEST_COLUMNS:
        chunks = rebuild_digest_chunks(stored, selected, digest_col).groupBy(
            "article_id"
        )
        digests = chunks.agg(
            concat_ordered(F.col("piece"), F.col("text")).alias(digest_col)
        )
        rebuilt = rebuilt.join(digests, "article_id", "left")
    return rebuilt.fillna("")


def rebuild_digest_chunks(
    stored: DataFrame,
    selected: DataFrame,
    digest_col: str,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Rebuild ``digest_col`` for the ``selected`` subset of ``stored`` as zero-indexed chunks of ``chunk_chars``.

    Each chunk of a group's full digest is built once and reused by every article that needs it. An empty
    digest produces no chunks.
    """
    (group_col, separator), (start, end) = RUNNING_DIGESTS[digest_col], map(
        F.col, OFFSET_COLUMNS[digest_col]
    )
    key_cols = [*BATCH_COLUMNS, group_col]
    chunk_start = F.col("piece") * chunk_chars

    def explode_chunk_indices(start_offset: Column, end_offset: Column) -> Column:
        index_bounds = (
            F.call_function("div", offset, F.lit(chunk_chars))
            for offset in (start_offset, end_offset - 1)
        )
        return F.explode(F.sequence(*index_bounds))

    non_empty = selected.filter(end > 0)
    max_offsets = non_empty.groupBy(key_cols).agg(F.max(end).alias("_reach"))
    span_end = F.least(start + _span_length(separator), "_reach")
    texts = (
        join_null_safe(stored, max_offsets, key_cols)
        .filter(start < F.col("_reach"))
        .withColumn("piece", explode_chunk_indices(start, span_end))
    )

    # Duplicates repeat the same text and separator, and a chunk may start or end anywhere in that span.
    delimited_text = F.concat("article_clean", F.lit(separator))
    slice_start = F.greatest(start, chunk_start)
    text_offset = (slice_start - start) % F.length(delimited_text)
    slice_length = F.least(span_end, chunk_start + chunk_chars) - slice_start
    repeated_text = F.repeat(
        delimited_text,
        F.ceil((text_offset + slice_length) / F.length(delimited_text)).cast("int"),
    )
    text_slice = F.substring(
        repeated_text, (text_offset + 1).cast("int"), slice_length.cast("int")
    )
    chunks = texts.groupBy(*key_cols, "piece").agg(
        concat_ordered(slice_start, text_slice).alias("text")
    )

    required_chunks = non_empty.select(
        "article_id",
        *key_cols,
        end,
        explode_chunk_indices(F.lit(0), end).alias("piece"),
    )
    text = F.substring(
        "text", 1, F.least(end - chunk_start, F.lit(chunk_chars)).cast("int")
    )
    return join_null_safe(required_chunks, chunks, [*key_cols, "piece"]).select(
        "article_id", "piece", text.alias("text")
    )
