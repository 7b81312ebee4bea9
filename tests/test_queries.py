"""Check every built-in query against its reference SQL, on the generated feed and on edge-case rows."""

import pytest

from broadsheet.queries import get_all_queries, get_reference_sql
from tests.compare import assert_matches_sql

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Queries that loop, collect or branch on the data, and so must handle empty input explicitly.
DATA_DEPENDENT = [
    "ingest_and_report",
    "ingest_incrementally",
    "reload_batches",
    "repair_stale_months",
    "pending_requests",
    "refresh_changed_months",
    "refresh_report_after_reloads",
    "upsert_articles_by_url",
    "run_saved_searches",
    "search_by_relevance",
    "paginate_articles",
    "volume_rollup",
    "story_clusters",
    "export_articles",
    "purge_publisher",
    "load_saved_searches",
    "replay_job_runs",
    "split_raw_buckets",
    "replace_indexed_batches",
    "convert_published_table",
    "refresh_lookup_copy",
    "maintain_search_index",
    "rebuild_stored_digests",
    "archive_old_batches",
    "select_deep_page",
]


@pytest.mark.parametrize("feed_dir", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, feed_dir):
    data_dir = request.getfixturevalue(feed_dir)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", DATA_DEPENDENT)
def test_query_matches_reference_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), get_reference_sql(QUERIES[name]), empty_dir
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(WITH_SQL)))
def test_query_without_reference_sql_runs_on_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == (name == "approx_distinct_reach")
