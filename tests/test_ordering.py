"""Tests for row numbering, ranking and joins on skewed keys, checked against plain Python."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import ordering
from broadsheet.operators.digests import DAY_SEPARATOR, build_day_digests
from broadsheet.operators.enrich import enrich
from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.session import temporary_settings
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.plans import get_final_plan


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows: half share one key, a third are exact duplicates, and one group has a null key."""
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "a", "b", None]), rng.randrange(50)) for _ in range(600)
    ]
    return rng.sample(rows + [("hot", 7)] * 300, 900)


def expected_row_numbers(rows):
    counts = Counter()
    for group, value in sorted(rows, key=lambda row: -row[1]):
        counts[group] += 1
        yield group, value, counts[group]


def test_positions_are_consecutive_across_slices(spark, skewed):
    df = feed.make_df(spark, "g string, v int", skewed)
    result = ordering.with_positions(df, [F.desc("v")], ["g"])
    assert sorted_rows(result) == sorted_rows(list(expected_row_numbers(skewed)))


@pytest.mark.parametrize("depth", [3, ordering.MAX_PUSHDOWN_LIMIT + 1])
def test_top_n_per_group_below_and_above_pushdown_limit(spark, skewed, depth):
    df = feed.make_df(spark, "g string, v int", skewed * 3)
    expected = [row for row in expected_row_numbers(skewed * 3) if row[2] <= depth]
    assert sorted_rows(
        ordering.top_n_per_group(df, [F.desc("v")], depth, ["g"])
    ) == sorted_rows(expected)


def test_duplicate_rows_are_distributed_across_slices(spark):
    duplicates = spark.range(8_000, numPartitions=8).select(F.lit("same").alias("v"))
    sizes = (
        ordering.sort_into_slices(duplicates, ["v"])
        .groupBy(ordering.SLICE_COLUMN)
        .count()
    )
    assert max(size for _, size in collect_rows(sizes)) <= 3_000


def test_rank_and_total_match_reference(spark, skewed):
    result = ordering.with_rank_and_total(
        feed.make_df(spark, "g string, v long", skewed), ["g"], "v"
    )
    group_values = {group: [v for g, v in skewed if g == group] for group, _ in skewed}
    assert sorted_rows(result) == sorted_rows(
        [
            (
                g,
                v,
                1 + sum(other > v for other in group_values[g]),
                sum(group_values[g]),
            )
            for g, v in skewed
        ]
    )


def test_digest_pieces_contain_each_text_exactly_once(spark):
    rows = [
        feed.article(i, f"2024-01-05 00:00:{i % 60:02}", content=f"t~{i}" * (i % 3))
        for i in range(95)
    ]
    rows += rows[:1] * 40 + [
        feed.article(200, content=None),
        feed.article(201, None, content="x"),
    ]
    pieces = collect_rows(
        build_day_digests(enrich(feed.articles(spark, rows)), piece_size=20).orderBy(
            "piece"
        )
    )
    assert [(piece, text_count) for _, piece, text_count, _ in pieces] == list(
        enumerate([20] * 6 + [15], 1)
    )
    ordered_rows = sorted(rows[:135], key=lambda row: (row["published_at"], row["url"]))
    texts = [text for piece in pieces for text in piece[3].split(DAY_SEPARATOR)]
    assert texts == [row["content"].replace("~", "") for row in ordered_rows]


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("k")
    df = spark.range(60_000, numPartitions=8).select(
        key, F.sha1(F.col("id").cast("string")).alias("v")
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with temporary_settings(spark, skew_join_settings):
        assert "skew=true" in get_final_plan(
            join_null_safe(df, df.groupBy("k").count(), ["k"])
        )


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10**6, True), (10**3, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, max_bytes, broadcast
):
    lookup = broadcast_if_small(spark.range(1_000), max_bytes)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = join_null_safe(spark.range(500, 2_000), lookup, ["id"])
        assert ("BroadcastHashJoin" in get_final_plan(joined)) == broadcast
        assert joined.count() == 500
