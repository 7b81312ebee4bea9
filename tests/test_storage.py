from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from broadsheet.arguments import JobRejectedError
from broadsheet.operators.enrich import enrich
from broadsheet.operators.report import daily_report
from broadsheet.plans import audit, reloads
from broadsheet.plans.current_articles import (
    CurrentArticles,
    article_sightings,
    reload_sightings,
)
from broadsheet.plans.store import ArticleStore
from broadsheet.schemas import FEED_TABLE_SCHEMAS, MONTH_SCHEMA, REPORT_SCHEMA
from broadsheet.sources import files
from broadsheet.sources.raw_zone import RawZone
from broadsheet.sources.tables import read_table
from broadsheet.streaming.reloads import BatchReplacer
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.feed import article, at, make_reload

WEEK = feed.week_of_articles()
JUNE, JULY = ("2021", "06"), ("2021", "07")


def data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def collect_urls(df) -> list[str]:
    return sorted(url for (url,) in collect_rows(df.select("url")))


def load_and_publish(spark, store, rows) -> ArticleStore:
    store.load(feed.table(spark, "articles", rows))
    store.publish()
    return store


def test_layout_has_one_directory_per_table_and_batch_date(
    spark, store, tmp_path, database
):
    load_and_publish(spark, store, WEEK)
    assert store.raw.path == f"{tmp_path}/root/{database}/raw_data/news"
    assert store.raw.dates() == {"2021-06-28", "2021-06-29", "2021-07-01"}
    assert sorted_rows(store.clean.partitions()) == [JUNE, JULY]
    assert collect_rows(store.clean.read().select("id", "name").distinct()) == [
        (None, None)
    ]
    assert collect_urls(store.clean.read_month(*JULY)) == ["u7", "u8"]
    assert store.clean.read_month("2021", "7").count() == 0


def test_load_overwrites_only_its_own_batch(spark, store):
    other_batch_row = article(9, "2021-06-28 12:00", phrase="other")
    load_and_publish(spark, store, [*WEEK, other_batch_row])
    other_date_files = {
        f for f in data_files(store.raw.path) if "2021-06-28" not in str(f)
    }
    load_and_publish(spark, store, [WEEK[0], WEEK[0]])
    assert collect_urls(store.clean.read()) == [
        "u1",
        "u1",
        "u5",
        "u6",
        "u7",
        "u8",
        "u9",
    ]
    assert other_date_files <= data_files(store.raw.path)


@pytest.mark.parametrize(
    "apply", [reloads.apply_reloads, reloads.apply_reloads_incrementally]
)
def test_emptied_month_partition_is_dropped_from_catalog_and_disk(spark, store, apply):
    load_and_publish(spark, store, [*WEEK, article(9, None, batch_date="2021-07-01")])
    pending_df = feed.table(
        spark,
        "reloads",
        [make_reload(1, "2021-07-01", []), make_reload(2, "2021-07-01", None)],
    )
    for _ in range(2):
        apply(store, pending_df)
        store.clean.sync_partitions()
        assert sorted_rows(store.clean.partitions()) == [JUNE]
        assert (
            collect_urls(store.raw.read())
            == collect_urls(store.clean.read())
            == [f"u{i}" for i in range(1, 7)]
        )
    assert not Path(store.clean.path, "year=2021", "month=07").exists()


def test_reload_jobs_share_ledger_and_skip_stale_reloads(spark, store):
    def make_reload_df(reload_id: int):
        rows = [article(10 + reload_id, "2021-07-01")]
        return feed.table(
            spark, "reloads", [make_reload(reload_id, "2021-07-01", rows)]
        )

    load_and_publish(spark, store, WEEK)
    streaming_job = BatchReplacer(store, publish=True)
    streaming_job.apply(make_reload_df(2))
    assert reloads.apply_reloads_incrementally(store, make_reload_df(1)) == set()
    assert collect_urls(store.clean.read_month(*JULY)) == ["u12"]
    reloads.apply_reloads(store, make_reload_df(4))
    streaming_job.apply(make_reload_df(3))
    assert (
        collect_urls(store.clean.read_month(*JULY))
        == collect_urls(store.raw.read_dates(["2021-07-01"]))
        == ["u14"]
    )


def test_incremental_reload_rewrites_only_affected_months_and_days(spark, store):
    load_and_publish(spark, store, WEEK)
    store.store_report()
    july_clean_files = data_files(f"{store.clean.path}/year=2021/month=07")
    july_report_files = data_files(f"{store.report.path}/year_month=2021-07")
    late_rows = [
        article(10, "2021-06-28 01:00", content="late"),
        article(11, "2020-12-31 01:00"),
    ]
    pending_df = feed.table(spark, "reloads", [make_reload(1, "2021-06-29", late_rows)])

    assert reloads.apply_reloads_incrementally(store, pending_df) == {
        JUNE,
        ("2020", "12"),
    }
    assert july_clean_files and july_report_files
    assert july_clean_files <= data_files(
        store.clean.path
    ) and july_report_files <= data_files(store.report.path)
    daily_totals = [
        (day, total) for day, _, total, _ in collect_rows(store.report.read())
    ]
    assert daily_totals == [("2020-12-31", 1), ("2021-06-28", 5), ("2021-07-01", 2)]

    refreshed_rows = sorted_rows(store.clean.read())
    reloads.apply_reloads_incrementally(store, pending_df)
    assert collect_rows(store.report.read()) == collect_rows(
        daily_report(store.clean.read())
    )
    store.publish()
    assert sorted_rows(store.clean.read()) == refreshed_rows


@pytest.mark.parametrize("publish", [ArticleStore.publish, audit.repair])
def test_publish_and_repair_refresh_stored_report(spark, store, publish):
    load_and_publish(spark, store, WEEK)
    store.store_report()
    replaced_batches_df = feed.table(spark, "articles", [WEEK[0], WEEK[6]])
    store.load(
        feed.table(
            spark, "articles", [article(9, None, batch_date="2021-06-28"), WEEK[0]]
        ),
        replaced_batches_df,
    )
    publish(store)
    totals = collect_rows(store.report.read().select("date_col", "articles"))
    assert totals == [("2021-06-28", 1), ("2021-06-29", 2), ("2021-06-29", 2)]


def test_tables_under_same_root_are_isolated(spark, store, tmp_path, database):
    load_and_publish(spark, store, WEEK)
    initial_files = data_files(store.clean.path)
    root = str(tmp_path / "root")
    for other_database, table in ((database, "_news"), (f"{database}_2", "News")):
        other_store = load_and_publish(
            spark, ArticleStore(spark, root, other_database, table), WEEK[:1]
        )
        other_store.publish()
        other_store.clean.unregister()
        other_store.clean.register()
        assert collect_urls(other_store.clean.read()) == ["u1"]
    assert (
        data_files(store.clean.path) == initial_files
        and store.clean.read().count() == 8
    )


def test_same_table_name_at_different_location_is_rejected(
    spark, store, tmp_path, database
):
    load_and_publish(spark, store, WEEK)
    with pytest.raises(JobRejectedError, match="table_conflict"):
        ArticleStore(
            spark, str(tmp_path / "it's elsewhere"), database, "news"
        ).publish()
    assert store.clean.read().count() == 8


def test_root_path_can_contain_spaces_and_quotes(spark, tmp_path, database):
    store = load_and_publish(
        spark, ArticleStore(spark, str(tmp_path / "it's 5%"), database, "news"), WEEK
    )
    store.publish()
    assert store.clean.read().count() == 8


def test_sync_partitions_detects_added_and_removed_directories(spark, store, tmp_path):
    load_and_publish(spark, store, WEEK)
    august_df = store.enriched(
        feed.table(spark, "articles", [article(9, "2021-08-01")])
    )
    files.append(august_df, store.clean.path, MONTH_SCHEMA.names)
    Path(store.clean.path, "year=2021", "month=06").rename(tmp_path / "archived")
    for _ in range(2):
        store.clean.sync_partitions()
        assert sorted_rows(store.clean.partitions()) == [JULY, ("2021", "08")]
    assert collect_urls(store.clean.read()) == ["u7", "u8", "u9"]


def test_raw_scan_is_recursive_and_excludes_sibling_directories(spark, tmp_path):
    rows = [article(1, source=None), article(2), article(3)]
    for directory, row in zip(
        ["news/2024-01-05", "news/2024-01-05/page=2/x", "news_copy/a"], rows
    ):
        feed.write_file(tmp_path / directory / "part.parquet", "articles", [row])
    raw_df = RawZone(spark, str(tmp_path / "news")).read(FEED_TABLE_SCHEMAS["articles"])
    assert sorted_rows(raw_df.select("article_id", "page", "source")) == [
        (1, 1, None),
        (2, 1, (None, None)),
    ]


def inject_task_failure(df, url: str):
    """Return ``df`` with a content column that fails the task when evaluated for ``url``."""
    content = F.when(F.col("url") == url, F.raise_error(F.lit("lost"))).otherwise(
        F.col("content")
    )
    return df.withColumn("content", content)


def test_failed_rebuild_leaves_previous_table_readable(spark, store):
    load_and_publish(spark, store, WEEK)
    with pytest.raises(Exception, match="lost"):
        store.clean.rebuild(inject_task_failure(store.raw.read(), "u7"))
    spark.catalog.refreshTable(store.clean.name)
    assert collect_urls(store.clean.read()) == [f"u{i}" for i in range(1, 9)]


def test_merge_upserts_by_url_and_moves_rows_between_partitions(spark, tmp_path):
    table = CurrentArticles(spark, str(tmp_path / "current"))
    existing_rows = [
        article(i, title="old", fetched=f"2024-0{i}-10") for i in (1, 2, 3)
    ]
    table.build(article_sightings(feed.table(spark, "articles", existing_rows)))
    january_files = data_files(f"{table.path}/first_month=2024-01")
    pending = [
        make_reload(
            1,
            "2024-01-05",
            [article(2, title="a"), article(2), article(4)],
            fetched="2024-02-10",
        ),
        make_reload(2, "2024-01-05", [article(3, title="stale")], fetched="2024-02-01"),
    ]
    for _ in range(2):
        table.merge(reload_sightings(feed.table(spark, "reloads", pending)))
        assert sorted_rows(
            table.read().select("url", "title", "first_fetched_at", "last_fetched_at")
        ) == [
            ("u1", "old", at("2024-01-10"), at("2024-01-10")),
            ("u2", None, at("2024-02-10"), at("2024-02-10")),
            ("u3", "old", at("2024-02-01"), at("2024-03-10")),
            ("u4", None, at("2024-02-10"), at("2024-02-10")),
        ]
    assert january_files <= data_files(table.path)


def test_replacing_report_days_preserves_other_days_and_drops_empty_months(
    spark, store
):
    def make_report_df(*days: tuple[str, int]):
        return feed.make_df(
            spark,
            REPORT_SCHEMA.toDDL(),
            [(day, "wire", total, "label") for day, total in days],
        )

    def collect_totals() -> list[tuple]:
        return collect_rows(store.report.read().select("date_col", "articles"))

    store.report.write(
        make_report_df(
            ("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-03", 3), ("2024-02-01", 4)
        )
    )
    store.report.replace_days(
        make_report_df(("2024-01-02", 9)), ["2024-01-02", "2024-01-03", "2024-02-01"]
    )
    assert collect_totals() == [("2024-01-01", 1), ("2024-01-02", 9)]
    store.report.write(make_report_df(("2024-03-01", 5)))
    assert collect_totals() == [("2024-03-01", 5)]


@pytest.mark.parametrize(
    "job", [audit.repair, ArticleStore.publish, lambda s: s.publish_months({JUNE})]
)
def test_jobs_do_not_truncate_table_when_raw_zone_is_missing(spark, store, job):
    store.clean.append(enrich(feed.table(spark, "articles", WEEK)))
    with pytest.raises(JobRejectedError, match="no_raw_zone"):
        job(store)
    assert store.clean.read().count() == 8


def test_audit_detects_changes_with_equal_row_counts_and_repairs_only_affected_months(
    spark, store
):
    load_and_publish(spark, store, [*WEEK, article(9, None, batch_date="2021-05-01")])
    june_files = data_files(f"{store.clean.path}/year=2021/month=06")
    edited_row = WEEK[7] | {"title": None, "description": WEEK[7]["title"]}
    replaced_batches_df = feed.table(
        spark, "articles", [WEEK[6], article(9, batch_date="2021-05-01")]
    )
    store.load(
        feed.table(spark, "articles", [WEEK[6], edited_row]),
        batches=replaced_batches_df,
    )

    findings = sorted_rows(audit.repair(store))
    assert findings == [
        (*JUNE, 6, 6, True),
        (*JULY, 2, 2, False),
        (None, None, 0, 1, False),
    ]
    assert sorted_rows(audit.compare_zones(store)) == [
        (*JUNE, 6, 6, True),
        (*JULY, 2, 2, True),
    ]
    assert june_files and june_files <= data_files(store.clean.path)


def test_sequential_reloads_accumulate_and_persist_after_rebuild(spark, store):
    load_and_publish(spark, store, [article(1), article(2, phrase="moon")])
    store.store_report()
    for reload_id, phrase in ((1, "tides"), (2, "moon")):
        rows = [article(10 * reload_id + n) for n in range(4)]
        reloads.apply_reloads_incrementally(
            store,
            feed.table(
                spark,
                "reloads",
                [make_reload(reload_id, "2024-01-05", rows, phrase=phrase)],
            ),
        )
    assert collect_rows(store.report.read().select("articles")) == [(8,)]
    store.publish()
    assert (
        collect_rows(store.report.read().select("articles")) == [(8,)]
        and store.clean.read().count() == 8
    )


@pytest.mark.parametrize("digests", [True, False])
def test_reload_rewrites_only_one_bucket_in_date_partition(
    spark, tmp_path, database, digests
):
    rows = [article(n, phrase=f"phrase {n}") for n in range(100)]
    initial_store = load_and_publish(
        spark,
        ArticleStore(
            spark, str(tmp_path), database, "news", digests=digests, buckets=8
        ),
        rows,
    )
    initial_files = data_files(initial_store.raw.path)
    reopened_store = ArticleStore(
        spark, str(tmp_path), database, "news", digests=digests
    )
    pending = [make_reload(1, "2024-01-05", [article(500)], phrase="phrase 7")]
    reloads.apply_reloads_incrementally(
        reopened_store, feed.table(spark, "reloads", pending)
    )
    assert len({path.parent for path in initial_files}) == 8
    assert (
        len(
            {
                path.parent
                for path in initial_files ^ data_files(reopened_store.raw.path)
            }
        )
        == 1
    )
    assert (
        collect_urls(reopened_store.clean.read())
        == collect_urls(reopened_store.raw.read())
        == sorted(f"u{n}" for n in {*range(100), 500} - {7})
    )


def test_merge_rewrites_only_one_bucket_in_month_partition(spark, tmp_path):
    path = str(tmp_path / "current")
    CurrentArticles(spark, path, buckets=8).build(
        article_sightings(feed.table(spark, "articles", list(map(article, range(40)))))
    )
    initial_files = data_files(path)
    table = CurrentArticles(spark, path)
    table.merge(
        article_sightings(
            feed.table(
                spark, "articles", [article(7, title="new", fetched="2024-05-01")]
            )
        )
    )
    assert (
        len({file.parent for file in initial_files}) == 8
        and len({file.parent for file in initial_files ^ data_files(path)}) == 1
    )
    assert table.read().count() == 40 and collect_rows(
        table.read().select("url", "title").dropna()
    ) == [("u7", "new")]
