from datetime import date

import pytest
from pyspark.sql import functions as F

from broadsheet.arguments import JobRejectedError
from broadsheet.operators import matching, search
from broadsheet.sources.tables import read_articles, read_table
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.feed import article


def ids(df):
    return sorted(article_id for (article_id,) in collect_rows(df.select("article_id")))


def make_saved_searches_df(spark, *phrases, **fields):
    rows = [
        {"search_id": i, "phrase": phrase} | fields for i, phrase in enumerate(phrases)
    ]
    return feed.table(spark, "saved_searches", rows)


def test_phrase_matches_literally_within_a_single_field(spark):
    rows = [
        article(1, title="Spring TIDES."),
        article(2, title=None, content="ebbtides"),
        article(3, title="ti", description="des"),
        article(4, content="100% t_des"),
    ]
    articles_df = feed.articles(spark, rows)
    assert ids(search.filter_phrase(articles_df, "Tides")) == [1, 2]
    assert ids(search.filter_phrase(articles_df, "t_des")) == [4]
    assert ids(search.filter_phrase(articles_df, ".*")) == []


@pytest.mark.parametrize(
    ("first_day", "last_day", "expected"),
    [
        ("2024-01-05", "2024-01-05", [2, 3]),
        (None, "2024-01-05", [1, 2, 3]),
        ("2024-01-05", None, [2, 3, 4]),
        (None, None, [1, 2, 3, 4, 5]),
        ("2024-01-06", "2024-01-04", []),
    ],
)
def test_date_bounds_are_inclusive_utc_days(spark, first_day, last_day, expected):
    times = [
        "2024-01-04 23:59:59",
        "2024-01-05",
        "2024-01-05 23:59:59.999999",
        "2024-01-06",
        None,
    ]
    articles_df = feed.articles(
        spark, [article(i, time) for i, time in enumerate(times, 1)]
    )
    assert ids(search.filter_date_range(articles_df, first_day, last_day)) == expected


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [
        ([(5, 5), (7, 7)], [5, 6, 7]),
        ([(5, None), (7, 7)], [5, 6, 7, 8]),
        ([(5, None), (None, 7)], [0, 4, 5, 6, 7, 8]),
        ([], [0, 4, 5, 6, 7, 8]),
    ],
)
def test_prefilter_limits_articles_to_overall_search_date_range(
    spark, bounds, expected
):
    articles_df = feed.articles(
        spark, [article(0, None), *(article(n, f"2024-01-0{n}") for n in range(4, 9))]
    )
    date_ranges = [[n and date(2024, 1, n) for n in pair] for pair in bounds]
    searches_df = feed.make_df(spark, "from_date date, to_date date", date_ranges)
    assert ids(search.prefilter_by_search_dates(articles_df, searches_df)) == expected


def test_pages_are_newest_first_with_nulls_last(spark):
    rows = [
        article(1, None),
        article(2, url=None),
        article(3),
        article(4, "2024-01-06"),
    ]
    articles_df = feed.articles(spark, rows)
    assert collect_rows(search.sort_articles(articles_df).select("article_id")) == [
        (4,),
        (3,),
        (2,),
        (1,),
    ]
    second_page_df = search.take_page(articles_df, page=2, page_size=2)
    assert sorted_rows(second_page_df.select("position", "article_id")) == [
        (3, 2),
        (4, 1),
    ]
    with pytest.raises(JobRejectedError):
        search.take_page(articles_df, page=0)


@pytest.mark.parametrize(
    ("more", "block_bytes"), [(0, matching.BLOCK_BYTES), (3_000, 20_000), (3_000, 100)]
)
def test_matcher_agrees_with_brute_force_for_short_and_long_phrase_lists(
    spark, odd_dir, more, block_bytes
):
    phrases = [
        "e",
        "5%",
        "nex",
        "😀",
        "語 😀",
        "zorvanex",
        "zorvanex z",
        "gate number 1",
        "\r\n",
        "absent",
    ]
    phrases += ["zorvanex " * 300, *(f"story {n}: the" for n in range(more))]
    articles_df = read_articles(spark, odd_dir).select(
        "article_id", "title", "description", "content"
    )
    phrases_df = feed.make_df(
        spark, "needle string", [(phrase,) for phrase in phrases * 2]
    )
    matcher = matching.PhraseMatcher(phrases_df, block_bytes)
    matches_df = matcher.matches(articles_df)
    assert sorted_rows(matcher.matches(matcher.shortlist(articles_df))) == sorted_rows(
        matches_df
    )
    assert sorted_rows(matches_df.select("article_id", "needle")) == sorted_rows(
        [
            (article_id, phrase)
            for article_id, *texts in collect_rows(articles_df)
            for phrase in phrases
            if any(phrase in text.lower() for text in texts if text)
        ]
    )


def test_relevance_favors_title_matches_term_frequency_and_short_texts(spark):
    filler = " and more words" * 20
    rows = [
        article(1, title="Other", content="tides" + filler),
        article(2, title="Other", content="tides"),
        article(3, title="Other", content="tides, tides"),
        article(4, title="Tides", content="tides, tides"),
        article(5, title="Other", content="nothing"),
    ]
    ranked_df = search.run_searches_by_relevance(
        feed.articles(spark, rows * 2), make_saved_searches_df(spark, "TIDES")
    )
    actual = collect_rows(
        ranked_df.orderBy("position").select("article_id", "total_results")
    )
    assert actual == [(4, 4), (3, 4), (2, 4), (1, 4)]
    assert ranked_df.filter(~F.col("score").between(0, 1)).count() == 0


def test_relevance_ranking_outperforms_recency_on_editor_grades(
    spark, large_sample_dir
):
    articles_df = read_articles(spark, large_sample_dir)
    searches_df = read_table(spark, large_sample_dir, "saved_searches").withColumns(
        {"page": F.lit(1), "page_size": F.lit(20)}
    )
    grades_df = read_table(spark, large_sample_dir, "relevance_judgements")
    recency_grade, relevance_grade = (
        run(articles_df, searches_df)
        .join(grades_df, ["search_id", "article_id"])
        .agg(F.avg("grade"))
        .first()[0]
        for run in (search.run_searches, search.run_searches_by_relevance)
    )
    assert relevance_grade > recency_grade + 0.3
