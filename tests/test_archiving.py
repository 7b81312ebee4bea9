"""Tests for archiving old batches and purging a source from all files. The texts are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from broadsheet.arguments import JobRejectedError
from broadsheet.operators.report import daily_report
from broadsheet.plans import archiving, ingest, purge, reloads
from broadsheet.plans.lookups import LookupCopy
from broadsheet.plans.store import ArticleStore
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.feed import article, make_reload
from tests.stops import stop_at_step
from tests.test_storage import (
    JULY,
    JUNE,
    WEEK,
    data_files,
    load_and_publish,
    collect_urls,
)

# Articles published on July 1 have batch dates on both sides of the cutoff.
ROWS = [
    *WEEK,
    article(9, "2021-07-01 23:00", batch_date="2021-06-29"),
    article(10, None, batch_date="2021-06-28"),
]
CUTOFF = "2021-07-01"


def expected_report(spark, rows: list[dict]) -> list[tuple]:
    return sorted_rows(daily_report(feed.articles(spark, rows)))


def test_archived_batches_are_excluded_from_table_and_rebuilds_but_still_reported(
    spark, store
):
    load_and_publish(spark, store, ROWS)
    report_lines = collect_rows(ingest.publish_report(store))
    with pytest.raises(JobRejectedError, match="bad_date"):
        archiving.archive_batches(store, "2021-7-1")
    assert not Path(store.folder("archive")).exists()

    changed_months = [
        archiving.archive_batches(store, day)
        for day in ("2021-06-29", CUTOFF, CUTOFF, "2021-01-01")
    ]
    store.publish()
    assert changed_months == [{JUNE, (None, None)}, {JUNE, JULY}, set(), set()]
    assert (
        collect_urls(store.clean.read())
        == collect_urls(store.raw.read())
        == ["u7", "u8"]
    )
    assert all(CUTOFF in path for path in store.raw.read().inputFiles())
    assert store.raw.dates() == {CUTOFF} and store.clean.months() == {JULY}
    expected_df = feed.table(
        spark, "articles", [row for row in ROWS if str(row["batch_date"]) < CUTOFF]
    )
    assert sorted_rows(store.archive.read().select(expected_df.columns)) == sorted_rows(
        expected_df
    )
    assert collect_rows(ingest.publish_report(store)) == report_lines
    assert not any(
        "/rows/" in path for path in store.report_rows(store.clean.read()).inputFiles()
    )
    assert sorted_rows(archiving.count_rows_by_location(store)) == [
        ("2021-06-28", 0, 4),
        ("2021-06-29", 0, 2),
        (CUTOFF, 2, 1),
    ]


@pytest.mark.parametrize("step", [5, 6, 7, 16, 20])
def test_report_is_correct_after_archiving_crashes(spark, store, step):
    load_and_publish(spark, store, ROWS)
    with stop_at_step(spark, step) as crash:
        archiving.archive_batches(store, CUTOFF)
    assert crash.happened and sorted_rows(
        store.report_rows(store.clean.read())
    ) == expected_report(spark, ROWS)
    store.publish()
    assert sorted(
        collect_urls(store.clean.read()) + collect_urls(store.archive.read())
    ) == sorted(row["url"] for row in ROWS)
    archiving.archive_batches(store, CUTOFF)
    assert store.clean.read().count() == 2 and store.archive.read().count() == 8


def test_late_reload_replaces_batch_in_archive_and_stored_report(spark, store):
    load_and_publish(spark, store, ROWS)
    store.store_report()
    archiving.archive_batches(store, CUTOFF)
    assert sorted_rows(store.report.read()) == expected_report(spark, ROWS)

    recent_row = article(20, "2021-07-01 01:00")
    late_row = article(21, "2021-06-30")
    reloads.apply_reloads_incrementally(
        store, feed.table(spark, "reloads", [make_reload(1, CUTOFF, [recent_row])])
    )
    assert sorted_rows(store.report.read()) == expected_report(
        spark, [*WEEK[:6], *ROWS[8:], recent_row]
    )
    reloads.apply_reloads_incrementally(
        store, feed.table(spark, "reloads", [make_reload(2, "2021-06-29", [late_row])])
    )
    assert sorted_rows(store.report.read()) == expected_report(
        spark, [*WEEK[:4], recent_row, late_row]
    )
    assert collect_urls(store.clean.read()) == ["u20"]


def find_files_containing(text: str, directory: Path) -> list[Path]:
    return [
        path
        for path in data_files(directory)
        if text in repr(pq.ParquetFile(path).read().to_pylist())
    ]


@pytest.mark.parametrize("segmented", [False, True])
def test_purge_removes_source_from_all_files_after_crashes_rebuilds_and_archiving(
    spark, tmp_path, database, segmented
):
    def make_article_to_purge(
        article_id: int, published_at: str | None, **fields
    ) -> dict:
        return article(
            article_id, published_at, source_id="hush", content="hush-hush", **fields
        )

    rows = [
        make_article_to_purge(1, "2024-01-05 01:00"),
        article(2, content="kept"),
        article(3, phrase="moon"),
    ]
    rows += [
        make_article_to_purge(4, "2024-03-01"),
        make_article_to_purge(5, None),
        make_article_to_purge(6, "2023-12-01"),
        article(7, "2023-12-01"),
    ]
    store = load_and_publish(
        spark,
        ArticleStore(spark, str(tmp_path), database, "news", segmented=segmented),
        rows,
    )
    store.store_report()
    archiving.archive_batches(store, "2024-01-01")
    for step in (1, 2):
        with stop_at_step(spark, step):
            store.load(feed.table(spark, "articles", [article(8, phrase="moon")]))
    LookupCopy(load_and_publish(spark, store, [article(8, phrase="moon")])).write()
    store.store_digests()
    path_parts = {
        part for path in find_files_containing("hush", tmp_path) for part in path.parts
    }
    assert {
        "_safety_copies",
        "_standby",
        "archive",
        "daily_report",
        "lookups",
        "digests",
    } <= path_parts

    purge.purge_source(store, "hush")
    assert (
        find_files_containing("hush", tmp_path)
        == purge.list_unpurged_paths(store)
        == []
    )
    assert store.raw.dates() == {"2024-01-05"}
    store.publish()
    assert collect_urls(store.clean.read()) == ["u2", "u8"] and collect_urls(
        store.archive.read()
    ) == ["u7"]
    assert sorted_rows(
        store.compact_digests.read().select("article_id", "date_end")
    ) == [(2, 4), (7, 0), (8, 0)]


def test_purge_reports_unpurged_paths(spark, store, caplog):
    load_and_publish(spark, store, WEEK)
    store.search_index.build()
    staging_dir = Path(store.clean.path, ".spark-staging-killed")
    staging_dir.mkdir()
    purge.purge_source(store, "alpha")
    assert purge.list_unpurged_paths(store) == [
        store.folder("search_index"),
        str(staging_dir),
    ]
    assert all(path in caplog.text for path in purge.list_unpurged_paths(store))
