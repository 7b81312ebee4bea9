"""End-to-end tests for the ingestion jobs. The malformed response bodies are synthetic."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from broadsheet.arguments import JobRejectedError
from broadsheet.plans import ingest
from broadsheet.plans.outcome import FAILURE, SUCCESS
from broadsheet.session import get_shared_dir
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.feed import article, entry, make_envelope, make_response

RESPONSES = [
    make_response(1, make_envelope(entry("replaced"))),
    make_response(
        2,
        make_envelope(entry("u1", content="a"), entry("u2", "soon"), entry("u3", None)),
    ),
    make_response(3, "denied", 401),
    make_response(3, "denied", 401),
    make_response(
        4,
        make_envelope(entry("u4", "2024-02-01 00:00:00", source_id="wire")),
        phrase="moon",
    ),
    make_response(5, "{oops", batch_date="2024-01-06"),
]


def days(lines) -> list[tuple]:
    return [tuple(json.loads(line).values())[:3] for line in lines]


def test_ingest_writes_articles_report_and_rejects_idempotently(
    spark, store, tmp_path, database
):
    responses_df = feed.table(spark, "responses", RESPONSES)
    for _ in range(2):
        result = ingest.run_ingest(
            responses_df, str(tmp_path / "root"), database, "news"
        )
        assert result.outcome == SUCCESS
        lines = [line for (line,) in collect_rows(result.lines)]
        assert days(lines) == [("2024-01-05", "N/A", 1), ("2024-02-01", "wire", 1)]
        stored_df = spark.table(f"{database}.news").select(
            "url", "year", "articles_by_date"
        )
        assert sorted_rows(stored_df) == [
            ("u1", "2024", "a"),
            ("u3", None, ""),
            ("u4", "2024", ""),
        ]
        assert sorted_rows(
            ingest.read_rejects(store).select("response_id", "position", "reason")
        ) == [
            (2, 2, "invalid_time"),
            (3, None, "http_error"),
            (5, None, "malformed"),
        ]
    run_dirs = sorted(Path(store.folder("report_json")).iterdir())
    assert len(run_dirs) == 1
    for run_dir in run_dirs:
        part_files = sorted(run_dir.glob("part-*"))
        assert [
            line for path in part_files for line in path.read_text().splitlines()
        ] == lines


def test_report_breaks_ties_by_source_not_by_json_text(spark, store):
    tied_body = make_envelope(entry("u1", source_id="a b"), entry("u2", source_id="a"))
    lines_df = ingest.ingest_and_report(
        store, feed.table(spark, "responses", [make_response(1, tied_body)])
    )
    assert [
        source for _, source, _ in days(line for (line,) in collect_rows(lines_df))
    ] == ["a", "a b"]


def test_later_failure_keeps_batch_and_later_empty_response_deletes_it(spark, store):
    steps = [
        (RESPONSES, 3),
        ([make_response(6, None, 500)], 3),
        ([make_response(7, make_envelope())], 1),
    ]
    for responses, expected_count in steps:
        ingest.load_responses(store, feed.table(spark, "responses", responses))
        assert store.raw.read().count() == expected_count


@pytest.mark.parametrize(
    ("newest", "stored"),
    [(make_envelope(entry("new")), [("new",)]), (make_envelope(), [])],
)
def test_late_response_does_not_overwrite_newer_response(spark, store, newest, stored):
    ingest.load_responses(
        store, feed.table(spark, "responses", [make_response(3, newest)])
    )
    late_responses = [
        make_response(1, make_envelope(entry("old"))),
        make_response(2, None, 500),
        make_response(4, make_envelope(), page=2),
    ]
    for _ in range(2):
        loaded_df = ingest.load_responses(
            store, feed.table(spark, "responses", late_responses), require_good=True
        )
        assert collect_rows(loaded_df.select("page")) == [(2,)]
        assert collect_rows(store.raw.read().select("url")) == stored
    assert collect_rows(ingest.read_rejects(store).select("response_id")) == [(2,)]
    assert sorted_rows(
        spark.read.parquet(store.applied_responses.path).select("response_id")
    ) == [(3,), (4,)]


@pytest.mark.parametrize(
    ("arguments", "reason"),
    [
        (("a b", "news"), "bad_name"),
        (("desk", "../up"), "bad_name"),
        (("desk", "news", " "), "bad_phrase"),
        (("desk", "news", "tides", "2024-02-30"), "bad_date"),
    ],
)
def test_invalid_arguments_fail_before_any_write(spark, tmp_path, arguments, reason):
    result = ingest.run_ingest(
        feed.table(spark, "responses", RESPONSES), str(tmp_path), *arguments
    )
    assert (result.outcome, result.reason) == (FAILURE, reason)
    assert not list(tmp_path.iterdir())


def test_search_without_valid_response_fails(spark, tmp_path, database):
    responses_df = feed.table(spark, "responses", RESPONSES)
    result = ingest.run_ingest(
        responses_df, str(tmp_path), database, "news", "tides", "2024-01-06"
    )
    assert (result.outcome, result.reason) == (FAILURE, "no_good_response")


def test_search_keeps_latest_articles_per_day_and_clears_days_without_matches(
    spark, store
):
    rows = [article(i, f"2024-01-05 0{i}:00", title="Tides") for i in (1, 2, 3)]
    articles_df = feed.articles(spark, [*rows, article(4, "2024-01-06", title="tides")])
    for input_df, expected_urls in (
        (articles_df, ["u2", "u3", "u4"]),
        (articles_df.filter("url < 'u4'"), ["u2", "u3"]),
    ):
        ingest.load_search(
            store, input_df, "tides", "2024-01-05", "2024-01-07", page_size=2
        )
        assert sorted_rows(store.raw.read().select("url")) == [
            (url,) for url in expected_urls
        ]


def test_incremental_run_rewrites_only_affected_months_even_in_new_session(
    spark, store
):
    ingest.ingest_and_report(
        store, feed.table(spark, "responses", RESPONSES), incremental=True
    )
    february_files = set(
        Path(store.clean.path, "year=2024", "month=02").glob("*.parquet")
    )
    store.clean.unregister()

    new_responses_df = feed.table(
        spark,
        "responses",
        [make_response(6, make_envelope(entry("u6", "2024-03-01T00:00:00Z")))],
    )
    lines_df = ingest.ingest_and_report(store, new_responses_df, incremental=True)
    assert days(line for (line,) in collect_rows(lines_df)) == [
        ("2024-02-01", "wire", 1),
        ("2024-03-01", "N/A", 1),
    ]
    assert sorted_rows(store.clean.partitions()) == [("2024", "02"), ("2024", "03")]
    assert february_files and all(path.exists() for path in february_files)


def test_search_applies_sort_key_and_pagination(spark, store):
    titles = [
        "tides tides tides",
        "tides and a great many other words",
        "tides tides",
        "nothing",
    ]
    articles_df = feed.articles(
        spark,
        [article(i, f"2024-01-05 0{i}:00", title=t) for i, t in enumerate(titles, 1)],
    )
    with pytest.raises(JobRejectedError, match="bad_sort_key"):
        ingest.search_and_report(
            store, articles_df, "tides", "2024-01-05", "2024-01-05", sort_by="title"
        )
    assert not store.raw.exists()
    for page, sort_by in ((2, "relevance"), (3, "published_at")):
        ingest.search_and_report(
            store, articles_df, "Tides", "2024-01-05", "2024-01-05", 1, page, sort_by
        )
    assert sorted_rows(store.clean.read().select("page", "position", "url")) == [
        (2, 2, "u3"),
        (3, 3, "u1"),
    ]


def test_reloading_saved_search_replaces_only_its_own_batch(spark, store):
    articles_df = feed.articles(
        spark, [article(i, f"2024-01-0{i}", title="Tides") for i in (1, 2, 3)] * 2
    )
    searches_df = feed.table(
        spark,
        "saved_searches",
        [{"search_id": i, "phrase": "tides", "page_size": 2} for i in (1, 2)],
    )
    ingest.load_saved_searches(store, articles_df, searches_df, "2024-02-01")
    ingest.load_saved_searches(
        store,
        articles_df.filter("article_id = 1"),
        searches_df.filter("search_id = 2"),
        "2024-02-01",
    )
    assert sorted_rows(
        store.raw.read().select("fetch_id", "position", "article_id")
    ) == [(1, 1, 3), (1, 2, 2), (2, 1, 1)]


def test_load_cleans_up_temporary_tables(spark, store):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    files_before = set(shared_dir.rglob("*.parquet"))
    ingest.ingest_and_report(store, feed.table(spark, "responses", RESPONSES))
    assert set(shared_dir.rglob("*.parquet")) == files_before
