"""Tests for hot-key paths and extreme analytics inputs that the SQL comparison tests do not cover."""

from datetime import date

import pytest

from broadsheet.analytics import fetches, revisions
from broadsheet.queries.stories import ARTICLE_REVISION_HISTORY_SQL
from broadsheet.sources.tables import read_articles
from tests import feed
from tests.compare import assert_matches_sql, collect_rows
from tests.feed import entry, make_envelope, make_response


@pytest.mark.parametrize("task_sightings", [0, 20])
def test_revision_history_matches_sql_when_hot_urls_are_split(
    spark, odd_dir, task_sightings
):
    history_df = revisions.revision_history(
        read_articles(spark, odd_dir), task_sightings
    )
    assert_matches_sql(history_df, ARTICLE_REVISION_HISTORY_SQL, odd_dir)


def test_pending_requests_are_page_ranges_even_for_huge_totals(spark):
    max_int = 2**31 - 1
    body = make_envelope(entry("u1"), total=max_int)
    responses = [
        make_response(page, body, page=page, phrase="5% *é~") for page in (0, 2, 3, 7)
    ]
    responses += [
        make_response(8, None, 500, phrase="failed", page_size=10),
        make_response(9, make_envelope(entry("u1"))),
    ]
    pending_df = fetches.pending_requests(feed.table(spark, "responses", responses))
    actual = collect_rows(pending_df.orderBy("phrase", "first_page"))
    assert [
        (phrase, first_page, last_page)
        for phrase, _, first_page, last_page, _ in actual
    ] == [
        ("5% *é~", 1, 1),
        ("5% *é~", 4, 6),
        ("5% *é~", 8, max_int),
        ("failed", 1, 1),
    ]
    assert actual[1][1::3] == (
        date(2024, 1, 5),
        "q=5%25%20%2A%C3%A9~&from=2024-01-05&to=2024-01-05&sortBy=publishedAt&pageSize=100&page=4",
    )
