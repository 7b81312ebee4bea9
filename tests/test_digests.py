"""Test running digests against a pure Python reference, for single-task and sharded batches."""

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import digests
from broadsheet.operators.enrich import enrich
from broadsheet.session import temporary_settings
from broadsheet.sources.tables import read_table
from tests import feed
from tests.compare import collect_rows, sorted_rows


def nulls_first_key(*values) -> list[tuple]:
    return [(value is not None, value) for value in values]


def brute_force(rows: list[dict]) -> list[tuple]:
    def build_digest(row: dict, group_column: str, separator: str) -> str:
        partition_keys = ("phrase", "batch_date", "page", group_column)
        texts = [
            (
                other["published_at"],
                other["url"],
                re.sub("[^ -;?A-Za-z]", "", other["content"]),
            )
            for other in rows
            if other["content"] is not None
            and all(other[key] == row[key] for key in partition_keys)
            and nulls_first_key(other["published_at"])
            <= nulls_first_key(row["published_at"])
        ]
        return separator.join(
            text for *_, text in sorted(texts, key=lambda t: nulls_first_key(*t))
        )

    return [
        (
            row["article_id"],
            build_digest(row, "date_col", "\n~\n"),
            build_digest(row, "source_id", "\n===\n"),
        )
        for row in rows
    ]


@pytest.mark.parametrize("share_size", [digests.SHARD_SIZE, 8])
def test_digests_match_brute_force_regardless_of_shard_size(spark, odd_dir, share_size):
    enriched_df = enrich(read_table(spark, odd_dir, "articles"))
    rows = [dict(zip(enriched_df.columns, row)) for row in collect_rows(enriched_df)]
    result_df = digests.with_running_digests(enriched_df, share_size=share_size)
    columns = ["article_id", "articles_by_date", "articles_by_source"]
    assert sorted_rows(result_df.select(columns)) == sorted_rows(brute_force(rows))


def test_heavily_duplicated_rows_are_spread_across_partitions(spark):
    duplicates_df = enrich(
        feed.table(spark, "articles", [feed.article(1, content="x")] * 400)
    )
    result_df = digests.with_running_digests(duplicates_df, share_size=10)
    partition_stats = collect_rows(
        result_df.groupBy(F.spark_partition_id(), F.length("articles_by_date")).count()
    )
    assert {length for _, length, _ in partition_stats} == {400 * 4 - 3}
    assert (
        sum(count for *_, count in partition_stats) == 400
        and max(count for *_, count in partition_stats) < 200
    )


def test_small_batch_of_long_texts_is_sharded_by_byte_size(spark):
    rows = [
        feed.article(n, f"2024-01-05 12:{n:02}", content=chr(97 + n % 26) * 3_000)
        for n in range(60)
    ]
    enriched_df = enrich(feed.table(spark, "articles", rows))
    result_df = digests.with_running_digests(enriched_df, task_bytes=500_000)
    partition_sizes = [
        size
        for _, size in collect_rows(
            result_df.groupBy(F.spark_partition_id()).agg(
                F.sum(F.length("articles_by_date"))
            )
        )
    ]
    assert len(partition_sizes) > 8 and max(partition_sizes) < sum(partition_sizes) / 4
    columns = ["article_id", "articles_by_date", "articles_by_source"]
    assert sorted_rows(result_df.select(columns)) == sorted_rows(
        digests.with_running_digests(enriched_df).select(columns)
    )
