"""Tests for every CLI command, invoked as a scheduler would. The malformed response bodies are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from broadsheet import cli
from broadsheet.plans.current_articles import CurrentArticles
from broadsheet.plans.outcome import FAILURE, SUCCESS
from tests import feed
from tests.compare import sorted_rows
from tests.feed import (
    article,
    at,
    entry,
    make_envelope,
    make_reload,
    make_response,
    run,
    to_utc,
)

TABLES = {
    "responses": [
        make_response(1, make_envelope(entry("u1"), entry("u2", "soon"))),
        make_response(
            2, make_envelope(entry("u4", "2024-02-01 00:00:00")), phrase="moon"
        ),
        make_response(3, "{oops", batch_date="2024-01-06"),
    ],
    "articles": [
        article(1, "2024-03-01", title="Tides"),
        article(2, "2024-03-02", phrase="old"),
    ],
    "reloads": [
        make_reload(1, "2024-03-01", []),
        make_reload(2, "2024-03-09", [article(3, "2024-03-09")], page=2),
    ],
    "job_runs": [run(1, "2024-04-01"), run(9, "2024-04-01")],
    "saved_searches": [{"search_id": 1, "phrase": "tides"}],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return feed.write(tmp_path_factory.mktemp("commands"), TABLES)


@pytest.fixture
def where(tmp_path, database):
    return ["--root", str(tmp_path / "root"), "--database", database, "--table", "news"]


@pytest.fixture
def command(spark, capsys):
    """Provide a CLI runner that returns ``field`` from each JSON output line, or FAILURE."""

    def run_command(*args, field: str = "date_col") -> list | str:
        exit_code = cli.main([str(arg) for arg in args], spark)
        *lines, outcome = capsys.readouterr().out.splitlines()
        assert (exit_code, outcome) in ((0, SUCCESS), (1, FAILURE))
        return (
            [json.loads(line)[field] for line in lines] if exit_code == 0 else outcome
        )

    return run_command


def test_load_reload_and_report_commands(command, data, where):
    responses_path = f"{data}/responses.parquet"
    articles_path = f"{data}/articles.parquet"
    assert command(
        "ingest", responses_path, *where, "--phrase", "tides", "--date", "2024-01-05"
    ) == ["2024-01-05"]
    assert command(
        "search", articles_path, "tides", "2024-03-01", "2024-03-02", *where
    )[1:] == ["2024-03-01"]
    assert command("backfill", articles_path, *where)[1:] == [
        "2024-03-01",
        "2024-03-02",
    ]
    assert command("reload", f"{data}/reloads.parquet", *where) == [
        "2024-01-05",
        "2024-03-02",
        "2024-03-09",
    ]
    assert command("report", *where, "--month", "2024", "03") == [
        "2024-03-02",
        "2024-03-09",
    ]
    assert command("query", "daily_report", data, "--lines", "1") == ["2024-03-01"]
    assert command("ingest", f"{data}/absent.parquet", *where) == FAILURE


@pytest.mark.parametrize("name", ["report", "audit"])
def test_read_commands_do_not_create_missing_table(command, where, tmp_path, name):
    assert command(name, *where) == FAILURE
    assert not list(tmp_path.iterdir())


def test_audit_repair_publishes_streamed_reloads(command, data, where):
    command("backfill", f"{data}/articles.parquet", *where, "--no-digests")
    assert (
        command("follow-reloads", f"{data}/reloads.parquet", *where, "--no-digests")
        == []
    )
    assert command("audit", *where, "--repair", field="in_sync") == [False]
    assert command("audit", *where, field="in_sync") == [True]
    assert command("report", *where) == ["2024-03-02", "2024-03-09"]


def test_streamed_reloads_can_be_published_on_arrival(command, data, where):
    command("backfill", f"{data}/articles.parquet", *where, "--no-digests")
    assert (
        command(
            "follow-reloads",
            f"{data}/reloads.parquet",
            *where,
            "--no-digests",
            "--publish",
        )
        == []
    )
    assert command("report", *where) == ["2024-03-02", "2024-03-09"]


def test_adopt_imports_legacy_date_directories(
    spark, command, where, database, tmp_path
):
    def write_legacy_file(directory: str, url: str, published_at: str) -> None:
        (tmp_path / directory).mkdir(parents=True, exist_ok=True)
        row = {
            "url": url,
            "publishedAt": to_utc(published_at),
            "urlToImage": "image",
            "date_col": "stale",
        }
        pq.write_table(
            pa.Table.from_pylist([row]), tmp_path / directory / f"{url}.parquet"
        )

    write_legacy_file("old/2021-06-28", "u1", "2021-06-28 09:00")
    write_legacy_file("old/2021-07-01", "u2", "2021-06-30 23:00")
    report_dates = command(
        "adopt", tmp_path / "old", "tides", *where, "--view", "served"
    )
    assert report_dates == ["2021-06-28", "2021-06-30"]
    assert sorted_rows(
        spark.sql(f"SELECT url, publishedAt, urlToImage FROM {database}.served")
    ) == [
        ("u1", at("2021-06-28 09:00"), "image"),
        ("u2", at("2021-06-30 23:00"), "image"),
    ]
    batches_df = spark.sql(
        f"SELECT phrase, string(batch_date), page FROM {database}.news"
    )
    assert sorted_rows(batches_df) == [
        ("tides", "2021-06-28", 1),
        ("tides", "2021-07-01", 1),
    ]

    write_legacy_file("old/2021-02-30", "u3", "2021-06-28 09:00")
    assert (
        command("adopt", tmp_path / "old", "tides", *where, "--name", "again")
        == FAILURE
    )


def test_directory_commands(spark, command, data, tmp_path):
    landing_dir = tmp_path / "inbox" / "batch_date=2024-01-05"
    landing_dir.mkdir(parents=True)
    (landing_dir / "saved.json").write_text(make_envelope(entry("u1")) + "\n<html>")
    assert command(
        "load-files", landing_dir.parent, tmp_path / "loaded", field="bad_lines"
    ) == [1]

    for input_type in ("articles", "reloads"):
        assert (
            command(
                "merge-links",
                input_type,
                f"{data}/{input_type}.parquet",
                tmp_path / "current",
            )
            == []
        )
    urls_df = CurrentArticles(spark, str(tmp_path / "current")).read().select("url")
    assert sorted_rows(urls_df) == [("u1",), ("u2",), ("u3",)]

    for expected in ([], FAILURE):
        assert (
            command("compact", f"{data}/articles.parquet", tmp_path / "compacted")
            == expected
        )


@pytest.mark.parametrize(
    ("job", "field", "expected"),
    [
        ("report", "date_col", ["2024-03-01", "2024-03-02"]),
        ("alerts", "article_id", [1]),
        ("unanswered", "run_id", [9]),
    ],
)
def test_streaming_jobs_process_available_data_and_stop(
    command, data, tmp_path, job, field, expected
):
    assert command("follow", job, data, tmp_path, field=field) == expected


def test_search_sort_and_page_options_and_run_replay(
    spark, command, data, where, tmp_path
):
    articles_path = f"{data}/articles.parquet"
    searches_path = f"{data}/saved_searches.parquet"
    assert (
        command("compact-table", *where)
        == command("export", "all", "url", *where)
        == FAILURE
    )
    assert (
        command(
            "search",
            articles_path,
            "tides",
            "2024-03-01",
            "2024-03-02",
            "--page",
            2,
            *where,
        )
        == []
    )
    assert command(
        "load-searches",
        articles_path,
        searches_path,
        "2024-04-01",
        "--sort-by",
        "relevance",
        *where,
    ) == ["2024-03-01"]
    assert (
        command(
            "replay",
            f"{data}/job_runs.parquet",
            f"{data}/responses.parquet",
            tmp_path / "replayed",
        )
        == []
    )
    assert sorted_rows(
        spark.read.parquet(str(tmp_path / "replayed" / "articles")).select("url")
    ) == [("u1",)]


def test_index_layout_and_archive_commands_on_segmented_table(command, data, where):
    articles_path = f"{data}/articles.parquet"
    days = ["2024-03-01", "2024-03-02"]
    assert command("publish", *where) == command("index", *where) == FAILURE
    assert (
        command("load-articles", articles_path, "--segmented", "--no-digests", *where)
        == days
    )
    assert command("publish", *where) == days
    assert (
        command("find", "tide", *where)
        == command("look-up", "--url", "u2", *where)
        == FAILURE
    )
    assert (
        command("index", *where)
        == command("lay-out", *where)
        == command("store-digests", *where)
        == []
    )

    assert (
        command("find", "IDE", *where) == days[:1]
        and command("find", "ide", "--first-day", days[1], *where) == []
    )
    assert (
        command("look-up", "--url", "u2", *where) == days[1:]
        and command("look-up", "--source", "x", *where) == []
    )
    assert command("look-up", "--time", *days, *where) == days[:1]
    assert command("digests", 2, 99, *where, field="articles_by_date") == [""]
    assert command("archive", days[1], *where, field="in_archive") == [1, 0]
    assert (
        command("report", *where)
        == command("report", "--month", 2024, "03", *where)
        == days
    )


def test_convert_table_and_refresh_z_ordered_copy(command, data, where):
    days = ["2024-03-01", "2024-03-02"]
    assert command("convert", *where) == FAILURE
    assert (
        command("load-articles", f"{data}/articles.parquet", "--no-digests", *where)
        == days
    )
    assert (
        command("lay-out", "--z-order", "url", "page", *where)
        == command("convert", *where)
        == []
    )
    assert command("look-up", "--value", "url", "u2", *where, field="segment") == [
        "00000001_0"
    ]
    assert command("lay-out", "--stale", *where) == []
    assert sorted(command("look-up", "--value", "page", 1, *where)) == days
