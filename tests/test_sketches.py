"""Tests that compare sketch estimates with exact results."""

from collections import defaultdict

import pytest

from broadsheet.analytics import sketches
from broadsheet.queries import fetching, trends
from broadsheet.queries import shared_sql as sql
from tests import feed
from tests.compare import connect_duckdb, collect_rows, sorted_rows


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(f"""
        SELECT period, count(*), count(DISTINCT url), count(DISTINCT author)
        FROM (SELECT *, unnest([date_col, date_col[:7], 'all']) AS period FROM {sql.DATED_ARTICLES})
        GROUP BY period""")
    expected = {period: counts for period, *counts in exact_counts.fetchall()}
    actual = collect_rows(trends.approx_distinct_reach(spark, data_dir))
    assert sorted(row[1] for row in actual) == sorted(expected)
    for level, period, article_count, *estimates in actual:
        assert level == {10: "day", 7: "month", 3: "all"}[len(period)]
        assert article_count == expected[period][0]
        assert estimates == pytest.approx(expected[period][1:], rel=0.05, abs=2)


def test_sketches_merge_and_count_empty_strings_but_not_nulls(spark):
    batches = [
        [feed.article(1, url="", author=None)],
        [feed.article(i, author=None) for i in (2, 2)],
    ]
    first_df, second_df = (
        sketches.build_daily_sketches(feed.articles(spark, rows)) for rows in batches
    )
    assert sorted_rows(
        sketches.estimate_distinct_counts(first_df.unionByName(second_df))
    ) == [
        ("all", "all", 3, 2, 0),
        ("day", "2024-01-05", 3, 2, 0),
        ("month", "2024-01", 3, 2, 0),
    ]


def test_quantiles_are_observed_lags_within_one_percent_rank_error(spark, data_dir):
    lags = defaultdict(list)
    lag_query = f"SELECT source_id, epoch_us(fetched_at) - epoch_us(published_at) FROM {sql.DATED_ARTICLES}"
    for source, lag_micros in connect_duckdb(data_dir).sql(lag_query).fetchall():
        lags[source].append(lag_micros // 10**6)
    actual = collect_rows(fetching.approx_fetch_lag_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        source: len(source_lags) for source, source_lags in lags.items()
    }
    for source, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lags[source]
            assert sum(lag < estimate for lag in lags[source]) <= (q + 0.01) * n
            assert sum(lag <= estimate for lag in lags[source]) >= (q - 0.01) * n


def assert_frequent(actual, exact_counts: dict, min_share: float) -> None:
    total = sum(exact_counts.values())
    assert {row[2] for row in actual} == {total}
    assert {term for term, n in exact_counts.items() if n >= min_share * total} <= {
        row[0] for row in actual
    }
    for term, estimate, _ in actual:
        assert exact_counts[term] >= min_share / 2 * total
        assert abs(estimate - exact_counts[term]) <= min_share / 2 * total


def test_frequent_terms_include_all_heavy_hitters_and_no_rare_terms(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(f"""
        SELECT term, count(*) FROM (
            SELECT lower(unnest(regexp_extract_all(article_clean, '[A-Za-z]+'))) AS term
            FROM {sql.ARCHIVE}) GROUP BY term""")
    assert_frequent(
        collect_rows(trends.approx_frequent_terms(spark, data_dir)),
        dict(exact_counts.fetchall()),
        0.001,
    )


def test_frequent_terms_with_far_more_words_than_counters(spark):
    rare_terms = [
        "".join(chr(97 + int(digit)) for digit in f"{n:05}") for n in range(18_000)
    ]
    exact_counts = dict.fromkeys(rare_terms, 1) | {
        "tide": 1_200,
        "moon": 400,
        "ebb": 400,
    }
    words = [word for word, n in exact_counts.items() for _ in range(n)]
    rows = [feed.article(i, content=" ".join(words[i::50])) for i in range(50)]
    frequent_terms_df = sketches.find_frequent_terms(
        feed.articles(spark, rows).repartition(7), min_share=0.02
    )
    assert_frequent(collect_rows(frequent_terms_df), exact_counts, 0.02)
