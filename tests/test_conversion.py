"""Tests for converting a month-partitioned table to a segmented table."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from broadsheet.arguments import JobRejectedError
from broadsheet.plans import audit, purge, reloads
from broadsheet.plans.conversion import convert_to_segments
from broadsheet.plans.evolution import load_with_new_columns
from broadsheet.plans.store import ArticleStore
from broadsheet.sources.segmented_table import SegmentedTable
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.feed import article, make_reload
from tests.stops import stop_at_step
from tests.test_publishing import (
    MONTH_OF_BATCHES,
    OLD_ARTICLES,
    assert_matches_rebuild,
    get_published_files,
)
from tests.test_storage import JULY, JUNE, data_files, load_and_publish, collect_urls


@pytest.fixture
def new_run(spark, tmp_path, database):
    return lambda: ArticleStore(
        spark, str(tmp_path), database, "news", segment_bytes=6_000
    )


def crash_before_cutover(store, monkeypatch) -> None:
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(ArticleStore, "use_converted", lambda store: 1 / 0)
        convert_to_segments(store, months_per_job=2)


def test_conversion_preserves_rows_and_reload_rewrites_one_segment(spark, new_run):
    store = load_and_publish(spark, new_run(), MONTH_OF_BATCHES)
    store.publish()
    store.clean.create_service_view("served")
    rows = sorted_rows(store.clean.read())
    old_path = store.clean.path
    old_files = data_files(old_path)
    assert convert_to_segments(store) == {("2024", "01")}

    new_store = new_run()
    assert (
        sorted_rows(new_store.clean.read().drop("segment")) == rows
        and data_files(old_path) == old_files
    )
    assert {table.name for table in spark.catalog.listTables(new_store.database)} >= {
        "news",
        "served",
    }
    assert not spark.catalog.tableExists(new_store.converted.draft.name)
    assert (
        convert_to_segments(new_store) == set()
        and spark.table(f"{new_store.database}.served").count() == 60
    )

    files_before = get_published_files(new_store)
    batch_files = get_published_files(new_store, "url = 'u5'")
    reloads_df = feed.table(
        spark,
        "reloads",
        [make_reload(1, "2024-01-02", [article(70, "2024-01-02")], phrase="phrase 1")],
    )
    reloads.apply_reloads_incrementally(new_store, reloads_df)
    assert (
        len(files_before) == 10
        and files_before - get_published_files(new_store) == batch_files
    )
    assert_matches_rebuild(new_store)


def test_retry_copies_only_months_changed_since_first_attempt(
    spark, new_run, monkeypatch
):
    crash_before_cutover(
        load_and_publish(spark, new_run(), [*OLD_ARTICLES, article(10, "2021-05-05")]),
        monkeypatch,
    )
    store = new_run()
    assert not isinstance(store.clean, SegmentedTable) and purge.list_unpurged_paths(
        store
    ) == [store.converted.path]
    reloads.apply_reloads_incrementally(
        store, feed.table(spark, "reloads", [make_reload(1, "2021-05-05", [])])
    )
    articles_df = feed.table(
        spark, "articles", [article(20, "2021-06-29", phrase="moon")]
    )
    load_with_new_columns(
        store, articles_df.withColumn("marks", F.create_map(F.lit("a"), F.lit(1)))
    )

    expected_urls = collect_urls(store.clean.read())
    assert convert_to_segments(store) == {JUNE, ("2021", "05")}
    assert collect_urls(
        store.clean.read()
    ) == expected_urls and store.clean.months() == {JUNE, JULY, (None, None)}
    assert collect_urls(store.clean.read().filter("marks['a'] = 1")) == ["u20"]
    assert collect_rows(audit.compare_zones(store).select("in_sync").distinct()) == [
        (True,)
    ]


def test_crash_during_cutover_never_exposes_partial_table(spark, new_run, monkeypatch):
    store = load_and_publish(spark, new_run(), OLD_ARTICLES)
    monthly_table = store.clean
    expected_urls = collect_urls(store.clean.read())
    missing_table_count = 0
    crash_before_cutover(store, monkeypatch)
    for step in count(1):
        monthly_table.unregister()
        monthly_table.register()
        with stop_at_step(spark, step) as crash:
            store.use_converted()
        if spark.catalog.tableExists(monthly_table.name):
            assert (
                collect_urls(spark.newSession().table(monthly_table.name))
                == expected_urls
            )
        else:
            missing_table_count += 1
        assert "segment" in new_run().clean.open().columns
        if not crash.happened:
            break
    assert (
        missing_table_count == 1
        and collect_urls(new_run().clean.read()) == expected_urls
    )
    with pytest.raises(JobRejectedError, match="table_conflict"):
        monthly_table.register()


def test_mismatched_copy_is_rejected_before_cutover(spark, new_run, monkeypatch):
    store = load_and_publish(spark, new_run(), OLD_ARTICLES)
    original_fill = SegmentedTable.fill
    monkeypatch.setattr(
        SegmentedTable,
        "fill",
        lambda table, df, months: original_fill(
            table, df.drop("articles_by_date"), months
        ),
    )
    with pytest.raises(JobRejectedError, match="copy_differs"):
        convert_to_segments(store)
    assert "segment" not in new_run().clean.open().columns


def test_purge_reports_pre_conversion_path_as_unpurged(spark, new_run):
    store = load_and_publish(
        spark, new_run(), [*OLD_ARTICLES, article(10, "2021-06-28", source_id="gone")]
    )
    old_path = store.clean.path
    convert_to_segments(store)
    purge.purge_source(store, "gone")
    assert "u10" not in collect_urls(store.clean.read()) and purge.list_unpurged_paths(
        store
    ) == [old_path]


def test_missing_table_is_rejected_before_any_write(new_run, tmp_path):
    with pytest.raises(JobRejectedError, match="no_table"):
        convert_to_segments(new_run())
    assert not list(tmp_path.iterdir())
