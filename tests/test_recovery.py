"""Tasks die halfway, as they do when an executor is lost, and whole runs die while they commit."""

from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from broadsheet.operators.digests import with_running_digests
from broadsheet.operators.enrich import enrich
from broadsheet.operators.ordering import with_positions
from broadsheet.operators.report import daily_report
from broadsheet.plans import audit, ingest, purge
from broadsheet.plans.current_articles import CurrentArticles, article_sightings
from broadsheet.plans.store import ArticleStore
from broadsheet.sources import files
from broadsheet.sources.safety_copies import COPIES_FOLDER
from broadsheet.sources.tables import read_table
from tests import feed
from tests.compare import collect_rows, sorted_rows


@pytest.fixture
def dying(tmp_path):
    """Passes rows through, but each task's first attempt fails after handing on half of them."""
    deaths = tmp_path / "deaths"
    deaths.mkdir()

    def die_once(batches):
        task = TaskContext.get()
        for batch in batches:
            if task.attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                Path(deaths, str(task.taskAttemptId())).touch()
                raise OSError("executor lost")
            yield batch

    def through(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(die_once, rows.schema)

    yield through
    assert any(deaths.iterdir())


def test_writes_neither_lose_nor_double_rows(spark, store, odd_dir, dying):
    archive = read_table(spark, odd_dir, "articles")
    store.raw.replace_batches(dying(store.enriched(archive)), archive)
    store.clean.rebuild(dying(store.raw.read()))
    assert sorted_rows(store.raw.read().select(archive.columns)) == sorted_rows(archive)
    assert collect_rows(audit.compare_zones(store).select("in_sync").distinct()) == [
        (True,)
    ]


def test_positions_have_no_gap_and_no_repeat(spark, odd_dir, dying):
    archive = read_table(spark, odd_dir, "articles").select("url")
    positions = collect_rows(
        dying(with_positions(dying(archive), ["url"])).select("position")
    )
    assert sorted(positions) == [(n,) for n in range(1, archive.count() + 1)]


def test_shared_digests_come_out_the_same(spark, odd_dir, dying):
    enriched = enrich(read_table(spark, odd_dir, "articles"))
    columns = ["article_id", "articles_by_source"]
    disturbed = dying(
        with_running_digests(dying(enriched), columns[1:], share_size=8).select(columns)
    )
    assert sorted_rows(disturbed) == sorted_rows(
        with_running_digests(enriched).select(columns)
    )


def stored_urls(rows: DataFrame) -> list[str]:
    return sorted(url for (url,) in collect_rows(rows.select("url")))


@pytest.fixture
def dying_in_commit(tmp_path, monkeypatch):
    """Within it, a write dies after a partition's old folder is gone and before the new one comes."""

    @contextmanager
    def at_partition(name: str):
        def die(write, rows, path, keys=()):
            if not Path(path, name).exists():
                return write(rows, path, keys)
            Path(path, name).rename(tmp_path / "lost")
            raise SystemExit

        with monkeypatch.context() as patch, pytest.raises(SystemExit):
            for write in (files.overwrite_partitions, files.append):
                patch.setattr(files, write.__name__, partial(die, write))
            yield

    return at_partition


@pytest.fixture
def stopped_load(spark, store, dying_in_commit):
    """The rows of a load of one batch that died while its date was replaced."""
    stored = [
        feed.article(1),
        feed.article(2, phrase="moon"),
        feed.article(3, "2024-01-06"),
    ]
    store.load(feed.table(spark, "articles", stored))
    store.publish()
    rows = feed.table(spark, "articles", [feed.article(4)])
    with dying_in_commit("batch=2024-01-05"):
        store.load(rows)
    assert stored_urls(store.raw.read()) == ["u3"]
    return rows


def test_a_rerun_restores_the_other_batches_of_the_date_once(
    spark, store, stopped_load
):
    store.load(stopped_load)
    assert stored_urls(store.raw.read()) == ["u2", "u3", "u4"]
    store.load(feed.table(spark, "articles", [feed.article(5, phrase="moon")]))
    store.publish()
    assert stored_urls(store.clean.read()) == ["u3", "u4", "u5"]
    assert len(list(Path(store.raw.path, COPIES_FOLDER).iterdir())) == 1


@pytest.mark.parametrize("publish", [ArticleStore.publish, audit.repair])
def test_publishing_after_a_stopped_load_keeps_the_other_batches(
    store, stopped_load, publish
):
    publish(store)
    assert stored_urls(store.clean.read()) == ["u2", "u3"]


def test_the_next_merge_finishes_one_that_died(spark, tmp_path, dying_in_commit):
    table = CurrentArticles(spark, str(tmp_path / "current"))

    def merge(*rows: dict) -> None:
        table.merge(article_sightings(feed.table(spark, "articles", list(rows))))

    merge(feed.article(1, title="old"), feed.article(2, title="kept"))
    with dying_in_commit("first_month=2024-04"):
        merge(feed.article(1, title="new", fetched="2024-04-02"))
    merge(feed.article(3, fetched="2024-05-01"))
    assert sorted_rows(table.read().select("url", "title")) == [
        ("u1", "new"),
        ("u2", "kept"),
        ("u3", None),
    ]


def make_response_df(spark, response_id: int, *times: str, **fields) -> DataFrame:
    entries = [
        feed.entry(f"u{response_id}-{n}", f"2024-{time}T12:00:00Z")
        for n, time in enumerate(times)
    ]
    return feed.table(
        spark,
        "responses",
        [feed.make_response(response_id, feed.make_envelope(*entries), **fields)],
    )


@pytest.mark.parametrize("lost", ["year=2024/month=01", "year_month=2024-01"])
def test_an_incremental_rerun_after_a_death_in_the_swap_equals_a_full_rebuild(
    spark, store, dying_in_commit, lost
):
    ingest.ingest_and_report(
        store,
        make_response_df(spark, 1, "01-05", "01-06", "01-06", "02-01"),
        incremental=True,
    )
    later = make_response_df(spark, 2, "01-05", "01-07", phrase="moon")
    with dying_in_commit(lost):
        ingest.ingest_and_report(store, later, incremental=True)
    assert ingest.ingest_and_report(store, later, incremental=True).count() == 4
    assert (
        stored_urls(store.clean.read()) == stored_urls(store.raw.read())
        and store.raw.read().count() == 6
    )
    assert collect_rows(store.report.read()) == collect_rows(
        daily_report(store.raw.read())
    )


def test_a_stopped_purge_loses_no_other_row(spark, store, dying_in_commit):
    store.load(
        feed.table(
            spark, "articles", [feed.article(1, source_id="gone"), feed.article(2)]
        )
    )
    store.publish()
    with dying_in_commit("batch=2024-01-05"):
        purge.purge_source(store, "gone")
    purge.purge_source(store, "gone")
    assert stored_urls(store.clean.read()) == stored_urls(store.raw.read()) == ["u2"]
