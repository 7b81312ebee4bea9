"""Tests for publishing with concurrent readers, incremental publishing and schema evolution."""

import shutil
from collections import defaultdict
from dataclasses import replace
from itertools import count

import pytest
from pyspark.sql import functions as F

from broadsheet.arguments import JobRejectedError
from broadsheet.operators.batches import get_batch_keys
from broadsheet.plans import ingest, reloads
from broadsheet.plans.evolution import load_with_new_columns
from broadsheet.plans.store import ArticleStore
from broadsheet.schemas import CLEAN_ROW_SCHEMA, ORIGIN_SCHEMA, TEXT, build_schema
from broadsheet.sources.segmented_table import SegmentedTable
from broadsheet.sources.state import JsonStateStore
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.feed import article, make_reload
from tests.plans import get_initial_plan
from tests.stops import stop_at_step
from tests.test_storage import (
    JULY,
    JUNE,
    WEEK,
    data_files,
    load_and_publish,
    collect_urls,
)

# June and the rows with a null timestamp change, July is emptied, and August is new.
OLD_ARTICLES = [*WEEK, article(9, None, batch_date="2021-06-28")]
NEW_ARTICLES = [
    article(10, "2021-06-28"),
    article(11, None, batch_date="2021-06-28"),
    article(12, "2021-08-01"),
]


def group_by_month(df) -> dict:
    urls_by_month = defaultdict(list)
    for url, *month in sorted(collect_rows(df.select("url", "year", "month"))):
        urls_by_month[tuple(month)].append(url)
    return urls_by_month


def load_without_publishing(spark, store, rows: list[dict]) -> None:
    store.load(
        feed.table(spark, "articles", rows),
        feed.table(spark, "articles", OLD_ARTICLES + NEW_ARTICLES),
    )


@pytest.mark.parametrize("rebuilds_before", [0, 1])
def test_rebuild_is_atomic_per_month_when_interrupted_at_any_step(
    spark, tmp_path, database, rebuilds_before
):
    source = ArticleStore(spark, str(tmp_path), database, "source", digests=False)
    old, new = (
        source.enriched(feed.table(spark, "articles", rows)).cache()
        for rows in (OLD_ARTICLES, NEW_ARTICLES)
    )
    before = group_by_month(old)
    after = group_by_month(new)
    saw_mixed_versions = False
    for step in count(1):
        clean = ArticleStore(spark, str(tmp_path), database, f"news_{step}").clean
        for _ in range(1 + rebuilds_before):
            clean.rebuild(old)
        with stop_at_step(spark, step) as stop:
            clean.rebuild(new)
        in_catalog = group_by_month(spark.newSession().table(clean.name))
        for actual in (
            in_catalog,
            group_by_month(replace(clean, table=f"registered_later_{step}").open()),
        ):
            assert all(
                actual[month] in (before[month], after[month])
                for month in {*before, *after, *actual}
            )
        saw_mixed_versions |= (in_catalog[JUNE] == after[JUNE]) != (
            in_catalog[None, None] == after[None, None]
        )
        clean.rebuild(new)
        assert (
            collect_urls(clean.read()) == collect_urls(new)
            and JULY not in clean.months()
        )
        if not stop.happened:
            break
    assert saw_mixed_versions


def test_rebuild_does_not_overwrite_version_left_live_by_interrupted_rebuild(
    spark, store, monkeypatch
):
    load_and_publish(spark, store, OLD_ARTICLES)
    update = JsonStateStore.update
    monkeypatch.setattr(
        JsonStateStore,
        "update",
        lambda state, **changes: update(state, **changes) or 1 / 0,
    )
    for rows in (NEW_ARTICLES, OLD_ARTICLES):
        load_without_publishing(spark, store, rows)
        with pytest.raises(ZeroDivisionError):
            store.publish()
    assert collect_urls(
        spark.newSession().table(store.clean.name).filter("month = '06'")
    ) == ["u10"]


@pytest.mark.parametrize("rewrite", [ArticleStore.publish])
def test_in_flight_query_survives_rewrite(spark, store, rewrite):
    load_and_publish(spark, store, OLD_ARTICLES)
    planned_rdd = store.clean.read().filter("month = '06'").select("url").rdd
    planned_rdd.getNumPartitions()
    load_without_publishing(spark, store, NEW_ARTICLES)
    rewrite(store)
    assert sorted(row.url for row in planned_rdd.collect()) == [
        f"u{n}" for n in range(1, 7)
    ]


def test_rebuilds_retain_only_one_previous_version(spark, store):
    load_and_publish(spark, store, OLD_ARTICLES)
    files_per_version = len(data_files(store.clean.path))
    for _ in range(3):
        store.publish()
    assert len(data_files(store.clean.path)) == 2 * files_per_version


MONTH_OF_BATCHES = [
    article(n, f"2024-01-{1 + n // 4:02}", phrase=f"phrase {n % 4}", content="x" * 900)
    for n in range(60)
]


@pytest.fixture
def segmented(spark, tmp_path, database):
    store = ArticleStore(
        spark, str(tmp_path), database, "news", segmented=True, segment_bytes=6_000
    )
    return load_and_publish(
        spark,
        store,
        [
            *MONTH_OF_BATCHES,
            article(60, None, batch_date="2024-01-02", phrase="phrase 1"),
        ],
    )


def get_published_files(store, condition: str = "true") -> set[str]:
    return {
        name
        for (name,) in collect_rows(
            store.clean.read().filter(condition).select("_metadata.file_path")
        )
    }


def assert_matches_rebuild(store) -> None:
    rows = sorted_rows(store.clean.read())
    store.publish()
    assert (
        sorted_rows(store.clean.read()) == rows
        and len(rows) == store.raw.read().count()
    )


@pytest.mark.parametrize("is_segmented", [False, True])
def test_new_batch_is_appended_without_rewriting_files(
    spark, tmp_path, database, is_segmented
):
    store = load_and_publish(
        spark,
        ArticleStore(spark, str(tmp_path), database, "news", segmented=is_segmented),
        WEEK,
    )
    store.publish()
    before = get_published_files(store)
    pending = feed.table(
        spark,
        "reloads",
        [make_reload(1, "2021-06-29", [article(20, "2021-06-29")], phrase="moon")],
    )
    assert reloads.apply_reloads_incrementally(store, pending) == {JUNE}
    assert (
        before < get_published_files(store)
        and len(get_published_files(store) - before) == 1
    )
    assert_matches_rebuild(store)


def test_replacing_batch_rewrites_only_affected_segments(
    spark, segmented, tmp_path, database
):
    reopened = ArticleStore(spark, str(tmp_path), database, "news")
    reopened.clean.unregister()
    assert (
        isinstance(reopened.clean, SegmentedTable)
        and reopened.clean.open().select("segment").distinct().count() == 10
    )
    before = get_published_files(reopened)
    affected_files = get_published_files(reopened, "url IN ('u5', 'u60')")

    rows = [article(70, "2024-01-02"), article(71, "2023-12-31")]
    pending = feed.table(
        spark, "reloads", [make_reload(1, "2024-01-02", rows, phrase="phrase 1")]
    )
    assert "(2 paths)" in get_initial_plan(
        reopened.clean.rows_of_batches(get_batch_keys(pending))
    )
    assert reloads.apply_reloads_incrementally(reopened, pending) == {
        ("2024", "01"),
        ("2023", "12"),
        (None, None),
    }
    assert {
        name.rpartition("/")[0] for name in before - get_published_files(reopened)
    } == {n.rpartition("/")[0] for n in affected_files}
    assert collect_urls(reopened.clean.read()) == sorted(
        f"u{n}" for n in {*range(60), 70, 71} - {5}
    )
    assert reopened.clean.months() == {("2024", "01"), ("2023", "12")}
    assert_matches_rebuild(reopened)


@pytest.mark.parametrize("step", [6, 8, 9, 11, 13, 16, 20])
def test_interrupted_incremental_load_completes_on_rerun(spark, segmented, step):
    changed = [article(70, "2024-01-02", phrase="phrase 1"), article(71, "2024-02-02")]
    segmented.load(feed.table(spark, "articles", changed))
    with stop_at_step(spark, step) as stop:
        segmented.publish_batches(feed.table(spark, "articles", changed))
    urls = collect_urls(spark.newSession().table(segmented.clean.name))
    assert (
        stop.happened
        and len(urls) == len(set(urls))
        and ("u5" in urls) != ("u70" in urls)
    )
    segmented.publish_batches(feed.table(spark, "articles", changed))
    assert collect_urls(segmented.clean.read()) == sorted(
        f"u{n}" for n in {*range(60), 70, 71} - {5}
    )


def test_new_columns_are_added_and_persist_across_rebuilds(
    spark, store, tmp_path, database
):
    load_and_publish(spark, store, WEEK)
    before = data_files(store.clean.path)
    incoming = feed.table(spark, "articles", [article(9, "2021-06-30")])
    incoming = incoming.select(
        F.lit(["a", "b"]).alias("Tags"),
        *reversed(incoming.columns),
        F.lit(None).alias("nothing"),
    )
    assert load_with_new_columns(
        store, incoming.withColumnRenamed("title", "TITLE")
    ) == ["tags"]
    assert before < data_files(store.clean.path)
    assert load_with_new_columns(store, incoming) == []

    store.clean.unregister()
    restored_root = shutil.copytree(
        tmp_path / "root",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("clean_data"),
    )
    restored_store = ArticleStore(spark, str(restored_root), database, "news")
    load_and_publish(spark, restored_store, [article(10, "2021-06-30", phrase="moon")])
    tags_by_id = dict(
        collect_rows(restored_store.clean.read().select("article_id", "tags"))
    )
    assert (
        tags_by_id == dict.fromkeys(range(1, 11)) | {9: ["a", "b"]}
        and restored_store.clean.read().count() == 10
    )


@pytest.mark.parametrize(
    ("column", "value", "reason"),
    [
        ("page", "1", "changed_type.*page"),
        ("source", 7, "changed_type.*source"),
        ("bucket", 1, "reserved_name"),
    ],
)
def test_incompatible_column_is_rejected_by_name_before_any_write(
    spark, store, tmp_path, column, value, reason
):
    load_and_publish(spark, store, WEEK)
    before = set(tmp_path.rglob("*"))
    columns = store.clean.read().columns
    incoming = feed.table(spark, "articles", WEEK).withColumns(
        {"new": F.lit(1), column: F.lit(value)}
    )
    with pytest.raises(JobRejectedError, match=reason):
        load_with_new_columns(store, incoming)
    assert set(tmp_path.rglob("*")) == before and store.clean.read().columns == columns


def test_table_registered_with_older_schema_is_migrated(
    spark, store, tmp_path, database
):
    old_schema = build_schema(
        [field for field in CLEAN_ROW_SCHEMA if field.name not in ORIGIN_SCHEMA.names]
    )
    old_store = load_and_publish(
        spark,
        ArticleStore(
            spark, str(tmp_path / "root"), database, "news", columns=old_schema
        ),
        WEEK[:1],
    )
    assert old_store.clean.add_columns(ORIGIN_SCHEMA[:1]) == ["fetch_id"]
    pending = feed.table(
        spark, "reloads", [make_reload(5, "2021-06-29", [article(20, "2021-06-29")])]
    )
    reloads.apply_reloads_incrementally(store, pending)
    assert sorted_rows(store.clean.read().select("url", *ORIGIN_SCHEMA.names)) == [
        ("u1", None, None),
        ("u20", 5, 1),
    ]
    assert store.clean.schema() == CLEAN_ROW_SCHEMA
    with pytest.raises(JobRejectedError, match="changed_type.*position"):
        ArticleStore(
            spark,
            str(tmp_path / "root"),
            database,
            "news",
            columns=build_schema(old_schema, position=TEXT),
        ).publish()


def test_saved_searches_with_same_phrase_are_separate_batches(spark, store):
    archive = feed.table(
        spark,
        "articles",
        [article(n, f"2024-01-0{n}", content=f"Gate {n}") for n in (1, 2, 3)],
    )

    def load_searches(*page_sizes: tuple[int, int]) -> None:
        searches = [
            {"search_id": search_id, "phrase": "gate", "page_size": size}
            for search_id, size in page_sizes
        ]
        searches_df = feed.table(spark, "saved_searches", searches)
        store.publish_batches(
            ingest.load_saved_searches(store, archive, searches_df, "2024-02-01")
        )

    load_searches((1, 3), (2, 2))
    load_searches((1, 1))
    assert sorted_rows(
        store.clean.read().select(
            "request_id", "phrase", "article_id", "articles_by_source"
        )
    ) == [
        (1, "gate", 3, "Gate 3"),
        (2, "gate", 2, "Gate 2"),
        (2, "gate", 3, "Gate 2\n===\nGate 3"),
    ]
