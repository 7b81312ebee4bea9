"""Tests for the lookup copy, which is clustered by source and time and has Bloom filters on URLs."""

import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from broadsheet.arguments import JobRejectedError
from broadsheet.plans import reloads
from broadsheet.plans.lookups import LookupCopy
from broadsheet.plans.store import ArticleStore
from broadsheet.queries import indexing
from broadsheet.sources import files
from broadsheet.sources.tables import read_articles
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.feed import article, at, make_reload
from tests.plans import count_scanned_rows, collect_stage_metrics
from tests.test_storage import (
    JULY,
    JUNE,
    WEEK,
    data_files,
    load_and_publish,
    collect_urls,
)

START = at("2024-01-01")
LAYOUT_COLUMNS = ["source_id", "published_at", "year", "month", "_metadata.file_path"]


def assert_clustered(rows: list[tuple], max_files: int, most: float) -> None:
    months = defaultdict(lambda: defaultdict(list))
    for *values, year, month, file_name in rows:
        months[year, month][file_name].append(values)
    for rows_by_file in months.values():
        total = sum(map(len, rows_by_file.values()))
        assert len(rows_by_file) <= max_files
        for column in (0, 1) if total >= 1_000 else ():
            file_stats = [
                ({row[column] for row in file_rows} - {None}, len(file_rows))
                for file_rows in rows_by_file.values()
            ]
            ranges = [
                (min(values), max(values), size)
                for values, size in file_stats
                if values
            ]
            for value in set().union(*(values for values, _ in file_stats)):
                assert (
                    sum(size for low, high, size in ranges if low < value < high)
                    <= most * total
                )


@pytest.mark.parametrize("feed_dir", ["odd_dir", "sample_dir"])
def test_lookup_copy_contains_all_archive_rows(spark, request, feed_dir):
    data_dir = request.getfixturevalue(feed_dir)
    result = indexing.lay_out_for_lookups(spark, data_dir)
    assert sorted_rows(result.select(result.columns[:4])) == sorted_rows(
        read_articles(spark, data_dir)[result.columns[:4]]
    )
    assert_clustered(
        collect_rows(result.select(*LAYOUT_COLUMNS[:4], "file_name")), 60, most=0.35
    )


def make_article_at(n: int, source: int | None, minute: int) -> dict:
    fields = {
        "source_id": None if source is None else f"s{source:03}",
        "url": f"u{n * 7919 % 10_007}",
    }
    return article(
        n, START + timedelta(minutes=minute), batch_date="2024-01-01", **fields
    )


RNG = random.Random(1)
DISTRIBUTIONS = {
    "independent": [
        make_article_at(n, RNG.randrange(200), RNG.randrange(40_000))
        for n in range(6_000)
    ],
    "correlated": [make_article_at(n, n // 30, n) for n in range(6_000)],
    "one hot source": [
        make_article_at(n, RNG.choice([100, None, RNG.randrange(200)]), n)
        for n in range(6_000)
    ],
    "mostly copies": [make_article_at(n, n % 200, n) for n in range(2_000)]
    + [make_article_at(-1, 100, 1_000)] * 4_000,
}


@pytest.fixture
def store(spark, tmp_path, database):
    return ArticleStore(spark, str(tmp_path), database, "news", digests=False)


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_files_are_clustered_by_source_and_time(spark, store, shape):
    copy = LookupCopy(load_and_publish(spark, store, DISTRIBUTIONS[shape]))
    copy.write(max_files=40)
    rows = collect_rows(copy.read().select(LAYOUT_COLUMNS))
    assert len(rows) == 6_000
    assert_clustered(rows, 40, most=0.2)


def test_lookups_match_full_scan_and_skip_most_rows(spark, store):
    copy = LookupCopy(load_and_publish(spark, store, DISTRIBUTIONS["independent"]))
    copy.write()
    lookups = {
        "source_id = 's123'": copy.by_source("s123"),
        "date_col = '2024-01-09'": copy.by_time(at("2024-01-09"), at("2024-01-10")),
        "url = 'u7919'": copy.by_url("u7919"),
    }
    for condition, result in lookups.items():
        assert (
            sorted_rows(result)
            == sorted_rows(store.clean.read().filter(condition))
            != []
        )
        assert count_scanned_rows(result) < (300 if "url" in condition else 2_000)
    assert copy.by_source(None).count() == 0
    urls_per_file = [
        pq.read_table(path, columns=["url"])["url"].to_pylist()
        for path in data_files(copy.path)
    ]
    assert all(min(urls) < "u7919" < max(urls) for urls in urls_per_file)


def test_rewrite_syncs_copy_without_modifying_source_table(spark, store):
    copy = LookupCopy(
        load_and_publish(
            spark, store, [*WEEK, article(9, None, batch_date="2021-07-01")]
        )
    )
    with pytest.raises(JobRejectedError, match="bad_file_count"):
        copy.write(0)
    assert not Path(copy.path).exists()
    before = data_files(store.clean.path)
    for _ in range(2):
        copy.write()
    assert (
        sorted_rows(copy.read()) == sorted_rows(store.clean.read())
        and data_files(store.clean.path) == before
    )

    store.load(
        feed.table(spark, "articles", WEEK[:1]), feed.table(spark, "articles", WEEK)
    )
    store.publish()
    copy.write(months=[JULY])
    assert collect_urls(copy.read()) == ["u1", "u2", "u3", "u4", "u5", "u6", "u9"]
    copy.write()
    assert collect_urls(copy.read()) == ["u1"]


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_z_order_files_are_evenly_sized_and_clustered(spark, store, shape):
    copy = LookupCopy(load_and_publish(spark, store, DISTRIBUTIONS[shape]))
    copy.write(max_files=40, z_order=LAYOUT_COLUMNS[:2])
    row_counts = [pq.read_metadata(path).num_rows for path in data_files(copy.path)]
    assert row_counts == [150] * 40
    assert_clustered(collect_rows(copy.read().select(LAYOUT_COLUMNS)), 40, most=0.45)


def test_three_column_z_order_enables_data_skipping_on_each_column(spark, store):
    rng = random.Random(3)
    rows = [
        row | {"author": f"a{rng.randrange(100):02}"}
        for row in DISTRIBUTIONS["independent"]
    ]
    copy = LookupCopy(load_and_publish(spark, store, rows))
    for columns in (["nothing"], ["articles_by_date"], ["url"] * 8):
        with pytest.raises(JobRejectedError, match="bad_columns"):
            copy.write(z_order=columns)
    assert not copy.exists()
    copy.write(z_order=["source_id", "published_at", "author"])
    lookups = {
        "source_id = 's023'": copy.by_source("s023"),
        "date_col = '2024-01-03'": copy.by_time(at("2024-01-03"), at("2024-01-04")),
        "author = 'a88'": copy.by_value("author", "a88"),
    }
    for condition, result in lookups.items():
        assert (
            sorted_rows(result)
            == sorted_rows(store.clean.read().filter(condition))
            != []
        )
        assert count_scanned_rows(result) < 3_000


@pytest.mark.parametrize("feed_dir", ["odd_dir", "sample_dir"])
def test_z_order_copy_contains_all_archive_rows(spark, request, feed_dir):
    data_dir = request.getfixturevalue(feed_dir)
    result = indexing.lay_out_in_z_order(spark, data_dir)
    assert sorted_rows(result.select(result.columns[:4])) == sorted_rows(
        read_articles(spark, data_dir)[result.columns[:4]]
    )


@pytest.mark.parametrize("segmented", [False, True])
def test_lookups_are_correct_while_stale_and_refresh_is_incremental(
    spark, tmp_path, database, segmented
):
    store = ArticleStore(
        spark, str(tmp_path), database, "news", digests=False, segmented=segmented
    )
    undated = article(9, None, batch_date="2021-01-01")
    in_may = article(10, "2021-05-05")
    copy = LookupCopy(load_and_publish(spark, store, [*WEEK, undated, in_may]))
    copy.write(z_order=["url"])
    before = data_files(copy.path)
    assert copy.refresh() == set() and data_files(copy.path) == before

    added = [article(20, "2021-06-29"), article(21, "2021-08-01")]
    pending = [
        make_reload(1, "2021-06-29", added, phrase="moon"),
        make_reload(2, "2021-01-01", []),
    ]
    reloads.apply_reloads_incrementally(store, feed.table(spark, "reloads", pending))
    assert (
        sorted_rows(copy.current())
        == sorted_rows(store.clean.read())
        != sorted_rows(copy.read())
    )
    assert (
        collect_urls(copy.by_url("u21")) == ["u21"]
        and collect_urls(copy.by_url("u9")) == []
    )

    assert copy.refresh() == {JUNE, ("2021", "08"), (None, None)}
    assert {Path(path).parent.name for path in before & data_files(copy.path)} == {
        "month=05",
        "month=07",
    }
    assert (
        sorted_rows(copy.read()) == sorted_rows(store.clean.read())
        and copy.stale_months() == set()
    )


def test_partially_written_months_fall_back_to_source_table(spark, store, monkeypatch):
    copy = LookupCopy(load_and_publish(spark, store, WEEK))
    overwrite = files.overwrite_partitions
    copy.write()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "overwrite_partitions",
            lambda df, *args: overwrite(df.limit(1), *args) or 1 / 0,
        )
        copy.write(months=[JUNE])
    assert (
        collect_urls(copy.read())
        != collect_urls(copy.current())
        == collect_urls(store.clean.read())
    )
    assert copy.refresh() == {JUNE} and collect_urls(copy.read()) == collect_urls(
        store.clean.read()
    )


def test_copy_with_digests_has_bounded_shuffle_and_output_size(
    spark, tmp_path, database
):
    store = load_and_publish(
        spark,
        ArticleStore(spark, str(tmp_path), database, "news"),
        feed.make_incompressible_pages(pages=24),
    )
    copy = LookupCopy(store)
    metrics = collect_stage_metrics(spark, lambda: copy.write(max_files=4))
    checksum = F.sum(F.xxhash64(*store.clean.read().columns).cast("decimal(38, 0)"))
    assert collect_rows(copy.read().agg(checksum)) == collect_rows(
        store.clean.read().agg(checksum)
    )
    assert metrics["shuffled"] < 20_000_000 and metrics["written"] < 10_000_000
