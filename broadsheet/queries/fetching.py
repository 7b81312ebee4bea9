"""Queries over the logs of search API calls and the job runs that made them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.analytics import fetches, schema_drift, sketches
from broadsheet.operators.enrich import flatten_source
from broadsheet.plans.ingest import split_responses
from broadsheet.queries import shared_sql as sql
from broadsheet.session import new_temp_path
from broadsheet.sources import responses
from broadsheet.sources.tables import read_articles, read_table


def _read_successful_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = responses.decode_valid_responses(
        read_table(spark, data_dir, "responses")
    )
    return responses.explode_articles(
        valid_df.select("response_id", "entries").dropDuplicates(["response_id"])
    )


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful response's status, reported total and article count."""
    return fetches.parse_response_envelopes(read_table(spark, data_dir, "responses"))


DECODE_RESPONSES_SQL = f"""
    SELECT response_id, document ->> '$.status' AS status,
           try_cast(total_results AS INT) AS total_results, article_count
    FROM {sql.SUCCESSFUL_CALLS}"""


def split_failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected calls separately, then read back each call's outcome and rejection reason."""
    outcomes = split_responses(
        read_table(spark, data_dir, "responses"), new_temp_path(spark, "calls")
    )
    is_accepted = (F.col("outcome") == "accepted").alias("accepted")
    return outcomes.select("response_id", is_accepted, "reason", "error")


SPLIT_FAILED_RESPONSES_SQL = f"""
    SELECT response_id, good AS accepted,
           CASE WHEN code IS NULL THEN 'no_answer' WHEN code NOT BETWEEN 200 AND 299 THEN 'http_error'
                WHEN NOT good THEN 'malformed' END AS reason,
           CASE WHEN code NOT BETWEEN 200 AND 299
                THEN 'Error: returned code is ' || code || '. body: ' || coalesce(body, '') END AS error
    FROM {sql.CALLS}"""


def explode_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful responses into one typed row per article, flagging invalid timestamps."""
    return flatten_source(_read_successful_entries(spark, data_dir)).select(
        "response_id",
        "position",
        "title",
        "source_id",
        "source_name",
        "author",
        "description",
        "published_at",
        "url",
        "url_to_image",
        "content",
        "rejected",
    )


EXPLODE_ARTICLES_SQL = f"""
    SELECT response_id, position, title, source_id, source_name, author, description, published_at,
           url, url_to_image, content, rejected
    FROM {sql.entries(sql.SUCCESSFUL_CALLS)}"""


def parse_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched article's raw and parsed publication timestamp."""
    raw_timestamp = F.get_json_object("entry", "$.publishedAt").alias("published_text")
    return _read_successful_entries(spark, data_dir).select(
        "response_id", "position", raw_timestamp, "published_at"
    )


PARSE_PUBLISHED_AT_SQL = f"""
    SELECT response_id, position, published_text, published_at FROM {sql.entries(sql.SUCCESSFUL_CALLS)}"""


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed calls per day, broken down by failure type."""
    return fetches.compute_daily_fetch_health(read_table(spark, data_dir, "responses"))


FETCH_HEALTH_DAILY_SQL = f"""
    SELECT fetched_at::DATE AS fetch_date, count(*) AS calls, count(*) FILTER (c.good) AS good,
           count(*) FILTER (code IS NULL) AS no_answer, count(*) FILTER (code = 429) AS rate_limited,
           count(*) FILTER (code NOT BETWEEN 200 AND 299 AND code <> 429) AS http_errors,
           count(*) FILTER (code BETWEEN 200 AND 299 AND NOT c.good) AS malformed,
           count(*) FILTER (NOT c.good) / count(*) AS failure_rate,
           coalesce(sum(article_count), 0)::BIGINT AS articles
    FROM {sql.CALLS} c GROUP BY 1"""


def fetch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed call's first successful retry and whether a refetch is still needed."""
    return fetches.find_failure_recoveries(read_table(spark, data_dir, "responses"))


FETCH_RECOVERY_SQL = f"""
    SELECT f.response_id,
           first(g.response_id ORDER BY g.fetched_at, g.response_id)
               FILTER (g.fetched_at > f.fetched_at) AS recovered_by,
           min((epoch_us(g.fetched_at) - epoch_us(f.fetched_at)) // 1000000)
               FILTER (g.fetched_at > f.fetched_at) AS wait_seconds,
           count(g.response_id) = 0 AS needs_refetch
    FROM {sql.CALLS} f LEFT JOIN {sql.SUCCESSFUL_CALLS} g USING (phrase, batch_date, page)
    WHERE NOT f.good GROUP BY f.response_id"""


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's loaded pages and articles with the total reported by the API."""
    return fetches.compute_search_completeness(read_table(spark, data_dir, "responses"))


FETCH_COMPLETENESS_SQL = f"""
    WITH searches AS (
        SELECT phrase, batch_date, count(page) AS pages_loaded,
               coalesce(sum(article_count), 0)::BIGINT AS articles_loaded,
               first(total_results ORDER BY page)::BIGINT AS total_results,
               first(article_count ORDER BY page) AS page_length
        FROM (SELECT DISTINCT phrase, batch_date FROM responses)
        LEFT JOIN {sql.LOADED_CALLS} USING (phrase, batch_date) GROUP BY ALL)
    SELECT * EXCLUDE (page_length), ceil(total_results / nullif(page_length, 0))::BIGINT AS pages_needed,
           coalesce(articles_loaded >= total_results, false) AS complete
    FROM searches"""


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's missing page ranges, with the request for the first page of each range."""
    return fetches.pending_requests(read_table(spark, data_dir, "responses"))


PENDING_REQUESTS_SQL = f"""
    WITH searches AS (
        SELECT phrase, batch_date, greatest(any_value(pages_needed), max(page), 1) AS wanted,
               last(page_size ORDER BY fetched_at, response_id) AS page_size
        FROM responses JOIN ({FETCH_COMPLETENESS_SQL}) USING (phrase, batch_date) GROUP BY ALL),
    fences AS (
        SELECT phrase, batch_date, page::BIGINT AS page FROM {sql.SUCCESSFUL_CALLS} WHERE page >= 1
        UNION SELECT phrase, batch_date, unnest([0, wanted + 1]) FROM searches),
    gaps AS (
        SELECT phrase, batch_date, page + 1 AS first_page,
               lead(page) OVER (PARTITION BY phrase, batch_date ORDER BY page) - 1 AS last_page
        FROM fences)
    SELECT phrase, batch_date, first_page, last_page,
           concat('q=', url_encode(phrase), '&from=', batch_date, '&to=', batch_date,
                  '&sortBy=publishedAt&pageSize=', page_size, '&page=', first_page) AS request
    FROM gaps JOIN searches USING (phrase, batch_date) WHERE first_page <= last_page"""


def missing_batch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges in each phrase's history."""
    return fetches.find_missing_date_ranges(read_table(spark, data_dir, "articles"))


MISSING_BATCH_DATES_SQL = """
    WITH loaded AS (SELECT DISTINCT phrase, batch_date FROM articles)
    SELECT a.phrase, a.batch_date + 1 AS gap_start, min(b.batch_date) - 1 AS gap_end,
           (min(b.batch_date) - a.batch_date - 1)::INT AS days
    FROM loaded a JOIN loaded b ON a.phrase = b.phrase AND b.batch_date > a.batch_date
    GROUP BY a.phrase, a.batch_date HAVING days > 0"""


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SUCCESS or FAILURE for each logged run, with the failure reason."""
    runs, calls = (
        read_table(spark, data_dir, name) for name in ("job_runs", "responses")
    )
    return fetches.compute_run_outcomes(runs, calls)


RUN_OUTCOMES_SQL = f"""
    WITH judged AS (
        SELECT run_id, entries, CASE
            WHEN coalesce(trim(phrase, ' '), '') = '' THEN 'bad_phrase'
            WHEN run_date IS NULL OR run_date LIKE '0000%' OR length(run_date) <> 10
                 OR try_cast(run_date AS DATE)::VARCHAR IS DISTINCT FROM run_date THEN 'bad_date'
            WHEN NOT regexp_full_match(coalesce(database_name, ''), '\\w+')
                 OR NOT regexp_full_match(coalesce(table_name, ''), '\\w+') THEN 'bad_name'
            WHEN NOT has_key THEN 'no_key' WHEN all_good IS NULL THEN 'no_response'
            WHEN NOT all_good THEN 'bad_response' END AS reason
        FROM job_runs LEFT JOIN (
            SELECT run_id, bool_and(good) AS all_good, sum(article_count) AS entries
            FROM {sql.CALLS} GROUP BY run_id) USING (run_id))
    SELECT run_id, if(reason IS NULL, 'SUCCESS', 'FAILURE') AS outcome, reason,
           if(reason IS NULL, entries, 0)::BIGINT AS articles
    FROM judged"""


def approx_fetch_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the lag between publication and fetch for each source."""
    return sketches.compute_fetch_lag_quantiles(read_articles(spark, data_dir))


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each JSON path and type in the response log: frequency, when seen and whether the schema declares it."""
    return schema_drift.profile_json_fields(read_table(spark, data_dir, "responses"))
