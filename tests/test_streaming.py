"""Tests for streaming jobs. Each job receives several input batches and is restarted between them."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from broadsheet.schemas import LONG, TEXT, build_schema
from broadsheet.session import temporary_settings
from broadsheet.streaming import articles, reloads, responses
from broadsheet.streaming.running import (
    IncrementalResult,
    StreamConfig,
    read_parquet_stream,
)
from tests import feed
from tests.compare import collect_rows, sorted_rows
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
from tests.plans import get_initial_plan


class StreamHarness:
    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.deliveries = 0
        self.schedule = StreamConfig(str(base_dir / "progress"), state_partitions=2)

    def deliver(self, start_query, **tables: list[dict]) -> None:
        """Write a file to each table's source directory and run the query until all input is processed."""
        self.deliveries += 1
        for name, rows in tables.items():
            feed.write_file(
                self.folder / name / f"{self.deliveries}.parquet", name, rows
            )
        streams = [
            read_parquet_stream(self.spark, str(self.folder / name), name)
            for name in tables
        ]
        start_query(*streams, self.schedule).awaitTermination()

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash after the write, forcing a micro-batch replay."""
        commits_dir = self.folder / "progress" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_late_articles_update_report_for_past_day(spark, inbox, output):
    job = articles.LiveReport(spark, output)
    first_batch = [
        article(1, "2024-01-05 09:00", source_id="early"),
        article(2, "2024-01-09"),
        article(3, None),
    ]
    inbox.deliver(job.start, articles=first_batch)
    assert [row[:3] for row in collect_rows(job.read())] == [
        ("2024-01-05", "early", 1),
        ("2024-01-09", "N/A", 1),
    ]
    inbox.forget_last_commit()
    inbox.deliver(
        job.start, articles=[article(4, "2024-01-05 10:00", source_id="late")] * 2
    )
    assert collect_rows(job.read()) == [
        ("2024-01-05", "late", 3, "2024-01-05T10:00:00Z-2024-01-05T11:00:00Z"),
        ("2024-01-09", "N/A", 1, "2024-01-09T00:00:00Z-2024-01-09T01:00:00Z"),
    ]


def test_live_report_reads_only_affected_days_and_rebuilds_missing_partition(
    spark, inbox, output, tmp_path
):
    job = articles.LiveReport(spark, output)
    inbox.deliver(
        job.start,
        articles=[article(1), article(2, "2024-01-09"), article(3, "2024-02-01")],
    )
    counts_df = job.counts_for(["2024-01-09"])
    assert {day for (day,) in collect_rows(counts_df.select("date_col"))} == {
        "2024-01-09"
    }
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        plan = get_initial_plan(counts_df)
    assert re.search(
        r"PartitionFilters: \[[^\]]*year_month#\d+ = 2024-01.*EqualTo\(date_col,2024-01-09",
        plan,
    )

    Path(output, "report", "year_month=2024-01").rename(tmp_path / "lost")
    inbox.deliver(job.start, articles=[article(4, "2024-01-09")])
    assert collect_rows(job.read().select("date_col", "articles")) == [
        ("2024-01-05", 1),
        ("2024-01-09", 2),
        ("2024-02-01", 1),
    ]


def test_sliding_windows_span_midnight_and_include_late_rows(spark, inbox, output):
    job = articles.SlidingHourCounts(spark, output)
    inbox.deliver(
        job.start, articles=[article(1, "2024-01-06 00:15"), article(2, None)]
    )
    inbox.forget_last_commit()
    inbox.deliver(
        job.start, articles=[article(3, "2024-01-05 23:44:59", source_id="wire")]
    )
    windows = collect_rows(job.read().orderBy("window_start"))
    assert [
        (f"{start:%H:%M}", f"{end:%H:%M}", *counts)
        for _, start, end, *counts in windows
    ] == [
        ("22:45", "23:45", 1, 0),
        ("23:00", "00:00", 1, 0),
        ("23:15", "00:15", 1, 0),
        ("23:30", "00:30", 2, 1),
        ("23:45", "00:45", 1, 1),
        ("00:00", "01:00", 1, 1),
        ("00:15", "01:15", 1, 1),
    ]


def test_deduplicator_emits_only_first_occurrence_of_each_url(spark, inbox, output):
    job = articles.LinkDeduplicator(spark, output)
    inbox.deliver(
        job.start, articles=[article(1, title="first")] * 9 + [article(2, url=None)]
    )
    inbox.forget_last_commit()
    inbox.deliver(
        job.start,
        articles=[article(3, url="u1", title="again"), article(4, None, url="U1")],
    )
    assert sorted_rows(job.read()) == [
        ("U1", 4, "tides", None),
        ("u1", 1, "tides", "first"),
    ]


def test_article_triggers_each_alert_once(spark, inbox, output):
    job = articles.SearchAlerts(spark, output)
    criteria = [("TIDES", None), ("tides", date(2024, 1, 5)), (" ", None)]
    rows = [
        {"search_id": i, "phrase": p, "from_date": d, "page": -1}
        for i, (p, d) in enumerate(criteria)
    ]
    searches_df = feed.table(spark, "saved_searches", rows)

    def start_query(stream_df, config):
        return job.start(stream_df, searches_df, config)

    matching_article = article(1, title="High tides")
    inbox.deliver(
        start_query,
        articles=[matching_article, matching_article, article(2, title="Low water")],
    )
    inbox.forget_last_commit()
    inbox.deliver(
        start_query, articles=[matching_article, article(3, None, content="tides")]
    )
    assert [row[:2] for row in sorted_rows(job.read())] == [(0, 1), (0, 3), (1, 1)]


def test_late_article_merges_two_bursts(spark, inbox, output):
    job = articles.PublishingBursts(spark, output)

    def make_articles(*times: str) -> list[dict]:
        return [article(1, f"2024-01-{time}", source_id="wire") for time in times]

    first_batch = make_articles(
        "05 23:10",
        "05 23:20",
        "05 23:40",
        "06 00:40",
        "06 00:40",
        "06 01:10",
        "06 01:40:00.1",
    )
    inbox.deliver(job.start, articles=first_batch + [article(2)] * 3)
    assert [row[3] for row in collect_rows(job.read())] == [3, 3]
    inbox.forget_last_commit()
    inbox.deliver(job.start, articles=make_articles("06 00:10"))
    assert collect_rows(job.read()) == [
        ("wire", at("2024-01-05 23:10"), at("2024-01-06 01:10"), 7)
    ]


def test_responses_are_loaded_once_and_invalid_input_is_quarantined(
    spark, inbox, output
):
    job = responses.ResponseLoader(spark, output)
    body = make_envelope(
        entry("u1", "soon"), entry("u2", content="é!"), entry("u3", None)
    )
    # The truncated body is synthetic test data.
    first_batch = [make_response(1, body), make_response(2, body[:-1])]
    inbox.deliver(job.start, responses=first_batch * 2)
    inbox.forget_last_commit()
    inbox.deliver(
        job.start,
        responses=[*first_batch, make_response(3, make_envelope(entry("u2")))],
    )
    assert sorted_rows(
        job.read().select("response_id", "position", "article_clean", "year", "month")
    ) == [
        (1, 2, "!", "2024", "01"),
        (1, 3, None, None, None),
        (3, 1, None, "2024", "01"),
    ]
    rejects_df = job.read_rejects().select("response_id", "position", "reason")
    assert sorted_rows(rejects_df) == [(1, 1, "invalid_time"), (2, None, "malformed")]


def test_runs_are_matched_to_responses_regardless_of_arrival_order(
    spark, inbox, output
):
    job = responses.UnansweredRuns(spark, output)
    fetch_times = {
        1: "12:04:00",
        2: "12:14:00",
        3: "12:14:00.000001",
        4: "12:03:59.999999",
        5: "12:09:59",
    }
    response_rows = [
        make_response(i, None, fetched=f"2024-01-05 {time}")
        for i, time in fetch_times.items()
    ]
    response_rows += [
        make_response(6, None, code, fetched="2024-01-05 12:05") for code in (None, 500)
    ]
    runs = [run(i, "2024-01-05 12:04") for i in range(1, 7)] + [
        run(7, "2024-01-05 13:00")
    ]
    inbox.deliver(job.start, job_runs=runs[1::2], responses=response_rows[::2])
    assert [row[0] for row in sorted_rows(job.read())] == [2, 4, 6]
    inbox.forget_last_commit()
    inbox.deliver(
        job.start,
        job_runs=runs[::2],
        responses=response_rows[1::2] + [make_response(99, None)],
    )
    assert [row[0] for row in sorted_rows(job.read())] == [3, 4, 6, 7]
    assert [
        row[0] for row in sorted_rows(job.read(now=to_utc("2024-01-05 13:05")))
    ] == [3, 4, 6]


def test_stale_reload_does_not_overwrite_newer_reload(spark, inbox, store):
    store.load(feed.table(spark, "articles", feed.week_of_articles()))
    job = reloads.BatchReplacer(store)
    latest_reload = make_reload(5, "2021-06-28", [article(9, "2021-06-28 08:00")] * 2)
    inbox.deliver(job.start, reloads=[latest_reload, make_reload(4, "2021-06-29", [])])
    inbox.forget_last_commit()
    stale_reloads = [
        make_reload(i, day, [article(1)])
        for i, day in ((1, "2021-06-28"), (2, "2021-06-29"))
    ]
    inbox.deliver(
        job.start,
        reloads=[*stale_reloads, latest_reload, make_reload(6, "2021-07-01", None)],
    )
    assert [row[3:] for row in collect_rows(job.read().orderBy("batch_date"))] == [
        (5, 2, 1, at("2021-06-28 08:00")),
        (4, 0, 0, None),
        (None, 2, 2, at("2021-07-01 23:30")),
    ]


def test_incremental_result_reads_only_latest_generation(spark, tmp_path):
    schema = build_schema(key=TEXT, total=LONG)
    result = IncrementalResult(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
        2,
    )
    assert result.read().count() == 0
    batches = [[("a", 1)], [("a", 2), (None, 5)], [], [("b", 1)], [("a", 4)]]
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            result.write(feed.make_df(spark, schema.toDDL(), changes), batch_id)
    assert all("generation=2" in path for path in result.read().inputFiles())

    # Simulate a crash before the next generation's first write completes.
    (tmp_path / "generation=3").mkdir()
    assert dict(collect_rows(result.read())) == {"a": 7, "b": 1, None: 5}


def test_skewed_response_id_is_deduplicated_per_task_before_shuffle(spark):
    skewed_df = spark.range(90_000, numPartitions=3).select(
        F.when(F.col("id") % 1_000 == 1, F.col("id")).otherwise(0)
    )
    deduplicated_df = skewed_df.toDF("response_id").filter(
        responses.is_first_in_task("response_id")
    )
    assert sorted(collect_rows(deduplicated_df)) == [(0,)] * 3 + [
        (n,) for n in range(1, 90_000, 1_000)
    ]
    assert "Exchange" not in get_initial_plan(deduplicated_df)
