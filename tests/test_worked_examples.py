"""Edge-case tests for each analysis, using small synthetic datasets and hand-calculated expected results."""

from datetime import date

import pytest

from broadsheet.analytics import fetches, phrases, publishers, quality, stories, volume
from broadsheet.operators import batches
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
)

JAN_5 = date(2024, 1, 5)


def assert_rows_equal(actual_df, columns: str, expected: list[tuple]) -> None:
    rows = sorted_rows(actual_df.select(columns.split()))
    assert rows == [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in sorted_rows(expected)
    ]


def test_completeness_uses_total_results_from_lowest_loaded_page(spark):
    responses = [
        make_response(1, None, 500),
        make_response(2, make_envelope(entry("old"), total=99), page=2),
        make_response(3, make_envelope(entry("a"), entry("b"), total=5), page=2),
        make_response(4, make_envelope(entry("c"), total=1), page=3),
        make_response(5, make_envelope(total=0), phrase="empty"),
        make_response(6, '{"articles":[{}]}', phrase="no claim"),
        make_response(7, "{oops", phrase="failed"),
    ]
    assert_rows_equal(
        fetches.compute_search_completeness(
            feed.table(spark, "responses", responses * 2)
        ),
        "phrase pages_loaded articles_loaded total_results pages_needed complete",
        [
            ("tides", 2, 3, 5, 3, False),
            ("empty", 1, 0, 0, None, True),
            ("no claim", 1, 1, None, None, False),
            ("failed", 0, 0, None, None, False),
        ],
    )


def test_fetch_health_counts_each_response_in_exactly_one_category(spark):
    valid_body = make_envelope(entry("a"), entry("b"))
    responses = [
        make_response(1, valid_body, 299),
        make_response(2, valid_body, None),
        make_response(3, valid_body, 429),
        make_response(4, valid_body, 300),
    ]
    responses += [
        make_response(5, '{"articles":null}'),
        make_response(6, None, 199, fetched="2024-04-02"),
    ]
    assert_rows_equal(
        fetches.compute_daily_fetch_health(
            feed.table(spark, "responses", responses * 2)
        ),
        "fetch_date calls good no_answer rate_limited http_errors malformed failure_rate articles",
        [
            (date(2024, 4, 1), 5, 1, 1, 1, 1, 1, 0.8, 2),
            (date(2024, 4, 2), 1, 0, 0, 0, 1, 0, 1.0, 0),
        ],
    )


def test_run_outcome_reports_first_matching_failure_reason(spark):
    run_overrides = [
        {"phrase": "  ", "run_date": None},
        {"run_date": "2023-02-29", "table_name": ""},
        {"table_name": "news\n", "has_key": False},
        {"has_key": False},
        {},
        {},
        {"phrase": "\t"},
    ]
    runs = [
        run(n, "2024-04-01", **overrides) for n, overrides in enumerate(run_overrides)
    ]
    responses = [
        make_response(n, make_envelope(entry("a"))) for n in (0, 5, 6, 6, 99)
    ] + [make_response(7, None, 500, run_id=5)]
    reasons = [
        "bad_phrase",
        "bad_date",
        "bad_name",
        "no_key",
        "no_response",
        "bad_response",
    ]
    assert_rows_equal(
        fetches.compute_run_outcomes(
            feed.table(spark, "job_runs", runs),
            feed.table(spark, "responses", responses),
        ),
        "run_id outcome reason articles",
        [
            *((n, "FAILURE", reason, 0) for n, reason in enumerate(reasons)),
            (6, "SUCCESS", None, 1),
        ],
    )


def test_missing_date_ranges_are_bounded_by_first_and_last_date_per_phrase(spark):
    batch_dates = ["2024-02-27", "2024-03-01", "2024-03-02", "2024-03-04"]
    rows = [
        *(article(1, None, batch_date=day) for day in batch_dates),
        article(2, "2024-02-28", phrase="Tides"),
    ]
    assert_rows_equal(
        fetches.find_missing_date_ranges(feed.articles(spark, rows)),
        "phrase gap_start gap_end days",
        [
            ("tides", date(2024, 2, 28), date(2024, 2, 29), 2),
            ("tides", date(2024, 3, 3), date(2024, 3, 3), 1),
        ],
    )


def test_reload_differences_compare_text_sets_per_url(spark):
    stored_rows = [
        article(1),
        article(2, title=""),
        article(3, title="a"),
        article(3, title="b"),
        article(4),
        article(5, url=None),
    ]
    reload_rows = [
        article(1),
        article(1),
        article(2),
        article(3, title="a"),
        article(6),
        article(7, url=None),
    ]
    pending_reloads = [
        make_reload(1, JAN_5, []),
        make_reload(2, JAN_5, reload_rows),
        make_reload(3, JAN_5, None),
        make_reload(4, JAN_5, [], page=2),
    ]
    assert_rows_equal(
        batches.compute_reload_differences(
            feed.articles(spark, stored_rows),
            feed.table(spark, "reloads", pending_reloads),
        ),
        "page reload_id added removed edited unchanged",
        [(1, 2, 1, 1, 2, 1), (2, 4, 0, 0, 0, 0)],
    )


def test_restatements_include_only_days_with_changed_metrics(spark):
    stored_rows = [
        article(1, source_id="wire"),
        article(2, "2024-01-06", batch_date=JAN_5),
        article(3, "2024-01-07", batch_date=JAN_5),
    ]
    reload_rows = [
        article(1, source_id="post"),
        article(4, source_id="A"),
        article(9, "2024-01-06", title="edited"),
    ]
    noon = at("2024-01-05 12:00")
    assert_rows_equal(
        batches.compute_report_restatements(
            feed.articles(spark, stored_rows),
            feed.table(spark, "reloads", [make_reload(1, JAN_5, reload_rows)]),
        ),
        "date_col articles_before articles_after sources_before sources_after peak_before peak_after",
        [
            ("2024-01-05", 1, 2, ["wire"], ["A", "post"], noon, noon),
            ("2024-01-07", 1, 0, ["N/A"], [], at("2024-01-07"), None),
        ],
    )


def test_syndicated_story_requires_fifty_clean_characters_and_two_publishers(spark):
    text = "x" * 50
    rows = [
        article(2, source_name=" Wire ", content=f"é {text} "),
        article(3, source_name="Post", content=text),
        article(1, "2024-01-09", source_name="Wire", content=text),
        article(4, None, source_name="Third", content=text),
        article(5, source_name="Third", content=text.upper()),
        *(
            article(6 + n, source_name=name, content=text[1:])
            for n, name in enumerate(["Wire", "Post"])
        ),
    ]
    assert_rows_equal(
        stories.syndicated_stories(feed.articles(spark, rows * 2)),
        "first_article_id first_publisher first_published_at last_published_at articles publishers",
        [(2, "Wire", at("2024-01-05 12:00"), at("2024-01-09"), 3, 2)],
    )


def test_rollup_counts_distinct_values_per_period(spark):
    rows = [
        article(1, source_id="a"),
        article(1, source_id="a"),
        article(1, "2024-02-01", phrase="moon"),
        article(2, None),
    ]
    rows += [article(3, "2024-02-01", source_id="A", url=None)]
    assert_rows_equal(
        volume.rollup_by_period(feed.articles(spark, rows)),
        "level period articles urls sources phrases without_source_id",
        [
            ("day", "2024-01-05", 2, 1, 1, 1, 0),
            ("day", "2024-02-01", 2, 1, 1, 2, 1),
            ("month", "2024-01", 2, 1, 1, 1, 0),
            ("month", "2024-02", 2, 1, 1, 2, 1),
            ("year", "2024", 4, 1, 2, 2, 1),
            ("all", "all", 4, 1, 2, 2, 1),
        ],
    )


def test_trending_terms_compare_against_previous_calendar_day(spark):
    titles_by_day = {
        "04": ["flat"] * 3 + ["Up"],
        "05": ["flat up2UP Été"] * 3 + ["rare", "rare"],
        "07": ["flat"] * 3,
    }
    rows = [
        article(10 * int(day) + n, f"2024-01-{day}", title=title)
        for day, titles in titles_by_day.items()
        for n, title in enumerate(titles)
    ]
    assert_rows_equal(
        phrases.find_trending_terms(feed.articles(spark, rows * 2)),
        "date_col position term articles previous rise",
        [
            ("2024-01-04", 1, "flat", 3, 0, 4.0),
            ("2024-01-05", 1, "été", 3, 0, 4.0),
            ("2024-01-05", 2, "up", 3, 1, 2.0),
            ("2024-01-07", 1, "flat", 3, 0, 4.0),
        ],
    )


def test_spike_threshold_is_three_times_trailing_seven_day_mean(spark):
    counts_by_day = {"01": 28, "08": 12, "15": 9, "23": 10}
    rows = [
        article(1, f"2024-01-{day}")
        for day, count in counts_by_day.items()
        for _ in range(count)
    ]
    assert_rows_equal(
        phrases.detect_volume_spikes(feed.articles(spark, rows)),
        "date_col articles previous_week ratio",
        [("2024-01-08", 12, 28, 3.0)],
    )


def test_share_of_voice_counts_distinct_urls_per_week_starting_monday(spark):
    rows = [
        article(1, "2024-01-07 23:59"),
        article(1, "2024-01-08"),
        article(2, "2024-01-14"),
        article(3, "2024-01-22"),
    ]
    rows += [
        article(1, "2024-01-08", phrase="moon"),
        article(4, "2024-01-08", phrase="moon", url=None),
    ]
    assert_rows_equal(
        phrases.compute_share_of_voice(feed.articles(spark, rows * 2)),
        "phrase week_start urls share rnk change",
        [
            ("tides", date(2024, 1, 1), 1, 1.0, 1, 1),
            ("tides", date(2024, 1, 8), 2, 2 / 3, 1, 1),
            ("moon", date(2024, 1, 8), 1, 1 / 3, 2, 1),
            ("tides", date(2024, 1, 22), 1, 1.0, 1, 1),
        ],
    )


def test_current_source_name_is_latest_with_ties_broken_by_code_point(spark):
    name_history = [
        ("2024-01-01", " b "),
        ("2024-01-09", "b"),
        ("2024-01-09", "B"),
        ("2024-01-10", "  "),
        (None, "c"),
    ]
    rows = [
        article(1, timestamp, source_id="wire", source_name=name)
        for timestamp, name in name_history
    ]
    assert_rows_equal(
        publishers.build_source_name_history(feed.articles(spark, rows)),
        "source_name first_seen last_seen articles is_current",
        [
            ("b", at("2024-01-01"), at("2024-01-09"), 2, False),
            ("B", at("2024-01-09"), at("2024-01-09"), 1, True),
        ],
    )


@pytest.fixture(scope="module")
def listed(spark):
    rows = [
        {"source_id": "wire", "domain": "Wire.example", "country": "de"},
        {"source_id": "also", "domain": "wire.example"},
    ]
    return feed.table(spark, "publishers", rows)


def test_sources_are_matched_by_exact_host(spark, listed):
    urls = [
        "https://WIRE.example:80/a",
        "https://www.wire.example/",
        "wire.example",
        "x://?q",
    ]
    rows = [
        *(article(n, url=url) for n, url in enumerate(urls)),
        article(9, source_id="", url=urls[0]),
    ]
    assert_rows_equal(
        publishers.match_sources_by_host(feed.articles(spark, rows * 2), listed),
        "article_id host source_id",
        [
            (0, "wire.example", "also"),
            (1, "www.wire.example", None),
            (2, None, None),
            (3, None, None),
        ],
    )


def test_coverage_distinguishes_unlisted_sources_from_listed_with_null_country(
    spark, listed
):
    rows = [
        article(1, source_id=source)
        for source in ("wire", "wire", "also", "Wire", None)
    ]
    assert_rows_equal(
        publishers.compute_monthly_coverage(feed.articles(spark, rows), listed),
        "year_month listed country articles sources share",
        [
            ("2024-01", True, "de", 2, 1, 0.4),
            ("2024-01", True, None, 1, 1, 0.2),
            ("2024-01", False, None, 2, 1, 0.4),
        ],
    )


def test_top_publishers_fall_back_from_source_id_to_source_name(spark):
    rows = [
        article(1, source_id="a"),
        article(2, source_name="a"),
        article(3),
        article(4, source_id="N/A"),
    ]
    assert_rows_equal(
        publishers.find_top_publishers(
            feed.articles(spark, [*rows, article(5, source_name="a ")])
        ),
        "publisher num_articles articles publishers",
        [("a", 2, 5, 3), ("N/A", 2, 5, 3)],
    )


def test_top_source_streak_continues_on_tie_and_ends_on_date_gap(spark):
    sources_by_day = {"01": ["a", "a", None], "02": ["a", None], "04": ["a"]}
    rows = [
        article(1, f"2024-01-{day}", source_id=source)
        for day, sources in sources_by_day.items()
        for source in sources
    ]
    jan_1, jan_2, jan_4 = (date(2024, 1, day) for day in (1, 2, 4))
    assert_rows_equal(
        publishers.find_top_source_streaks(feed.articles(spark, rows)),
        "source_id first_day last_day days num_articles",
        [
            ("a", jan_1, jan_2, 2, 3),
            (None, jan_2, jan_2, 1, 1),
            ("a", jan_4, jan_4, 1, 1),
        ],
    )


def test_hour_of_week_profile_starts_on_monday_utc(spark):
    timestamps = [
        "2024-01-07 23:59:59",
        "2024-01-08",
        "2024-01-15 00:59",
        "2024-01-15 00:00",
        None,
    ]
    assert_rows_equal(
        publishers.compute_hour_of_week_profile(
            feed.articles(spark, [article(1, timestamp) for timestamp in timestamps])
        ),
        "source_id weekday hour articles share",
        [(None, 7, 23, 1, 0.25), (None, 1, 0, 3, 0.75)],
    )


def test_authors_are_split_normalised_and_ranked_by_url_count(spark):
    bylines = [" ANN ,, ann,Bo", "Ann, HTTPS://a.example", "Cy, Bo", "Ann"]
    rows = [
        article(n, author=byline, url=None if n == 3 else f"u{n}")
        for n, byline in enumerate(bylines)
    ]
    assert_rows_equal(
        publishers.find_top_authors(feed.articles(spark, rows * 2), places=2),
        "author urls rnk",
        [("ann", 2, 1), ("bo", 2, 1)],
    )


def test_quality_profile_distinguishes_empty_strings_from_nulls(spark):
    empty_fields = {"source_id": "", "author": "", "title": "", "content": ""}
    rows = [article(1, **empty_fields)] * 2 + [
        article(2, None, url=None),
        article(3, "2024-04-02", batch_date=JAN_5, **empty_fields),
    ]
    assert_rows_equal(
        quality.quality_profile(feed.articles(spark, rows)),
        "row_count repeated_rows no_source_id no_author no_title no_url no_content no_time no_label "
        "off_date from_future",
        [(4, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1)],
    )


def test_cleaning_loss_counts_code_points(spark):
    rows = [
        article(1, content="a😀"),
        article(2, content="b日本"),
        article(3),
        article(4, content="", source_id="a"),
    ]
    assert_rows_equal(
        quality.compute_cleaning_loss(feed.articles(spark, rows)),
        "source_id texts chars_before chars_after mostly_lost loss",
        [(None, 2, 5, 2, 1, 0.6), ("a", 1, 0, 0, 0, None)],
    )


def test_original_length_includes_character_count_from_truncation_marker(spark):
    texts = ["😀… [+099 chars]", "x… [+5 chars]\n", "", "abcd", None]
    assert_rows_equal(
        quality.compute_original_length_stats(
            feed.articles(spark, [article(1, content=text) for text in texts])
        ),
        "texts shortened mean_length median_length max_length",
        [(4, 1, 29.5, 9.0, 100)],
    )
