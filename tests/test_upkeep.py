"""Tests for compacting, exporting, purging and analysing a published table, and replaying runs, on synthetic data."""

import json
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from broadsheet import cli
from broadsheet.analytics import quality, revisions, stories
from broadsheet.arguments import JobRejectedError
from broadsheet.functions import identity
from broadsheet.plans import export, ingest, purge, reloads, replay
from broadsheet.queries import upkeep
from broadsheet.schemas import DIGEST_COLUMNS
from broadsheet.sources.tables import read_table
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.feed import article, at, entry, make_envelope, make_response
from tests.plans import get_initial_plan
from tests.test_storage import WEEK, data_files, load_and_publish

HEADLINE = "The harbour opens its new gate"


def assert_time_ordered(rows: list[tuple], max_files: int) -> None:
    partitions = defaultdict(lambda: defaultdict(list))
    for timestamp, year, month, file_name, position in sorted(
        rows, key=lambda row: row[-1]
    ):
        partitions[year, month][file_name].append(timestamp)
        assert len(partitions[year, month][file_name]) == position
    for (year, _), times_by_file in partitions.items():
        assert len(times_by_file) <= max_files
        times = (
            [
                timestamp
                for file_times in sorted(times_by_file.values())
                for timestamp in file_times
            ]
            if year
            else []
        )
        assert times == sorted(times)


def test_full_table_compaction_preserves_rows(spark, odd_dir):
    compacted_df = upkeep.compact_published_table(spark, odd_dir)
    archive_df = read_table(spark, odd_dir, "articles").select(
        "article_id", "url", "published_at"
    )
    assert sorted_rows(compacted_df.select(archive_df.columns)) == sorted_rows(
        archive_df
    )
    assert_time_ordered([row[2:] for row in collect_rows(compacted_df)], 60)


def test_export_validates_before_writing_and_overwrites_previous_output(spark, store):
    load_and_publish(
        spark,
        store,
        [
            article(1, "2024-01-05 12:00:00.000007", title='a\n"é\\ '),
            article(2, None, title=""),
        ],
    )
    for columns, renames in (
        (["nope"], {}),
        (["url", "title"], {"url": "TITLE"}),
        (["url"], {"title": "t"}),
    ):
        with pytest.raises(JobRejectedError):
            export.export_table(store, "press", columns, renames)
    assert not Path(store.folder("exports")).exists()
    for _ in range(2):
        exported_df = export.export_table(
            store, "press", ["title", "published_at"], {"published_at": "at"}
        )
    assert sorted_rows(exported_df) == [
        ("", None),
        ('a\n"é\\ ', at("2024-01-05 12:00:00.000007")),
    ]
    lines = [
        line
        for path in Path(store.folder("exports")).rglob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert sorted(lines) == [
        '{"title":"","at":null}',
        r'{"title":"a\n\"é\\ ","at":"2024-01-05T12:00:00.000007Z"}',
    ]

    store.load(
        feed.table(spark, "articles", []),
        batches=store.raw.read().select("phrase", "batch_date", "page"),
    )
    store.publish()
    assert export.export_table(store, "press", ["title"]).count() == 0


def test_purge_removes_source_and_rewrites_only_affected_partitions(spark, store):
    rows = [
        article(1, "2024-01-05 01:00", source_id="gone", content="secret"),
        article(2, content="kept"),
    ]
    rows += [
        article(3, "2024-02-01", batch_date="2024-01-05"),
        article(4, "2024-03-01", source_id="gone"),
    ]
    load_and_publish(spark, store, [*rows, article(5, "2024-04-01", source_id="Gone")])
    unaffected_files = {
        path
        for path in data_files(store.clean.path)
        if path.parent.name in ("month=02", "month=04")
    }
    unaffected_files |= data_files(f"{store.raw.path}/batch=2024-04-01")
    assert purge.purge_source(store, "gone") == {("2024", "01"), ("2024", "03")}
    assert len(unaffected_files) == 3 and all(
        path.exists() for path in unaffected_files
    )
    for zone in (store.raw, store.clean):
        assert sorted_rows(zone.read().select("article_id", "articles_by_date")) == [
            (2, "kept"),
            (3, ""),
            (5, ""),
        ]
    assert store.clean.months() == {("2024", "01"), ("2024", "02"), ("2024", "04")}
    files_after_purge = data_files(store.raw.path) | data_files(store.clean.path)
    assert purge.purge_source(
        store, "gone"
    ) == set() and files_after_purge == data_files(store.raw.path) | data_files(
        store.clean.path
    )


def test_generated_ids_are_unique_for_boundary_fetch_ids(spark):
    fetches = [
        (i, p)
        for i in (-(2**63), -1, 0, 1, 2**41 - 1, 2**41, 2**63 - 1)
        for p in (1, 2**20 - 1, 2**20)
    ]
    fetches_df = feed.make_df(spark, "id long, position int", fetches)
    id_cols = [
        identity.entry_id(kind, F.col("id"), F.col("position"))
        for kind in (identity.RESPONSE, identity.RELOAD)
    ]
    ids = [
        value for pair in collect_rows(fetches_df.select(*id_cols)) for value in pair
    ]
    assert len(set(ids)) == 2 * len(fetches) and max(ids) < 0
    with pytest.raises(Exception, match="no article_id"):
        stories.story_clusters(feed.articles(spark, [article(None)])).collect()


def test_catalog_table_analytics_after_ingest_and_reload(
    spark, store, tmp_path, database, capsys
):
    envelope = make_envelope(
        entry("u1", title=HEADLINE),
        entry("u2", "soon"),
        entry("u3", title=HEADLINE.upper()),
        entry(None),
    )
    ingest.ingest_and_report(
        store, feed.table(spark, "responses", [make_response(1, envelope)])
    )
    ids_before_reload = sorted_rows(store.clean.read().select("position", "article_id"))
    reload_rows = [article(1, title="Edited"), article(9, title="Other")]
    reloads.apply_reloads_incrementally(
        store,
        feed.table(
            spark, "reloads", [feed.make_reload(1, "2024-01-05", reload_rows, page=2)]
        ),
    )
    news_df = spark.table(f"{database}.news")
    assert (
        sorted_rows(news_df.filter("page = 1").select("position", "article_id"))
        == ids_before_reload
    )

    analysed_df = news_df.join(stories.story_clusters(news_df), "article_id").join(
        revisions.stored_versions(news_df), "article_id", "left"
    )
    assert sorted_rows(
        analysed_df.select("page", "position", "story_size", "version")
    ) == [
        (1, 1, 3, 1),
        (1, 3, 3, 1),
        (1, 4, 1, None),
        (2, 1, 3, 2),
        (2, 2, 1, 1),
    ]
    history_df = revisions.revision_history(news_df).filter("url = 'u1'")
    assert sorted_rows(history_df.select("version", "title")) == [
        (1, HEADLINE),
        (2, "Edited"),
    ]
    assert collect_rows(
        quality.quality_profile(news_df).select("row_count", "repeated_rows")
    ) == [(5, 0)]

    table_args = [
        "--root",
        str(tmp_path / "root"),
        "--database",
        database,
        "--table",
        "news",
    ]
    training_rows = [
        article(n, title=title)
        for n, title in enumerate([HEADLINE, "Other edited"] * 3)
    ]
    feed.write(
        tmp_path,
        {
            "articles": training_rows,
            "section_labels": [
                {"article_id": n, "section": "ab"[n % 2]} for n in range(6)
            ],
        },
    )
    model_path = str(tmp_path / "model")
    assert (
        cli.main(
            [
                "train-sections",
                str(tmp_path / "articles.parquet"),
                str(tmp_path / "section_labels.parquet"),
                model_path,
            ],
            spark,
        )
        == 0
    )

    def run_cli(*command: str) -> list[dict]:
        capsys.readouterr()
        assert cli.main([*command, *table_args], spark) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()[:-1]]

    assert len({row["article_id"] for row in run_cli("analyse", "topics")}) == 5
    sections = {
        (row["url"], row["predicted_section"])
        for row in run_cli("predict-sections", model_path)
        if "url" in row
    }
    assert sections == {("u1", "a"), ("u3", "a"), ("u1", "b"), ("u9", "b")}
    assert (
        run_cli("compact-table", "--month", "2024", "01")
        == run_cli("export", "all", "url=link")
        == run_cli("purge", "x")
        == []
    )


def test_version_increments_on_each_change_to_a_hot_url(spark, tmp_path):
    titles = ["a", "a", None, None, "b", "a"] * 10
    responses = [
        make_response(
            n, make_envelope(entry("hot", title=title), entry(f"u{n}")), page=n + 1
        )
        for n, title in enumerate(titles)
    ]
    actual_df = upkeep.ingest_and_analyse(
        spark, feed.write(tmp_path, {"responses": responses * 2})
    )
    versions = [
        1 + sum(a != b for a, b in zip(titles[:n], titles[1:]))
        for n in range(len(titles))
    ]
    expected = [
        row
        for n, version in enumerate(versions)
        for row in ((n, 1, 60, version), (n, 2, 1, 1))
    ]
    assert sorted_rows(
        actual_df.select("response_id", "position", "story_size", "version")
    ) == sorted_rows(expected)


def test_replay_isolates_tables_and_is_idempotent(spark, tmp_path):
    targets = [
        ("Desk", "News"),
        ("desk", "news"),
        ("007", "news"),
        ("../up", "news"),
        ("desk", "news"),
    ]
    runs = [
        feed.run(n, "2024-04-01", database_name=db, table_name=table)
        for n, (db, table) in enumerate(targets)
    ]
    responses = [
        make_response(n, make_envelope(entry(f"u{n}"), entry("late", "soon")))
        for n in range(6)
    ] + [make_response(9, None, 500, run_id=4)]
    for _ in range(2):
        replay.replay_runs(
            feed.table(spark, "job_runs", runs),
            feed.table(spark, "responses", responses * 2),
            str(tmp_path),
        )
        replayed_df = replay.read_replayed(spark, str(tmp_path))
        assert sorted_rows(
            replayed_df.select("database_name", "table_name", "url")
        ) == [("007", "news", "u2"), ("desk", "news", "u1")]
        assert sorted_rows(
            replay.read_quarantine(spark, str(tmp_path)).select(
                "run_id", "response_id", "reason"
            )
        ) == [
            (3, None, "bad_name"),
            (4, None, "bad_response"),
            (None, 1, "invalid_time"),
            (None, 2, "invalid_time"),
        ]


def test_shuffle_excludes_recomputed_columns(spark, store):
    store.load(feed.table(spark, "articles", WEEK))
    plan = get_initial_plan(store.enriched(store.raw.read().drop(*DIGEST_COLUMNS)))
    shuffle_subplan = plan[plan.index("Exchange rangepartitioning") :]
    assert (
        "content" in shuffle_subplan
        and "article_clean" not in shuffle_subplan
        and "custom_field" not in shuffle_subplan
    )
