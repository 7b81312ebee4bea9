"""Fetch log analytics: failed calls, recoveries, missing pages and dates, and run outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.arguments import NAME_PATTERN
from broadsheet.functions.requests import build_request_query
from broadsheet.functions.text import is_blank
from broadsheet.functions.times import is_date, seconds_between, utc_day
from broadsheet.operators.joins import join_null_safe
from broadsheet.operators.ordering import SLICE_COLUMN, sort_into_slices
from broadsheet.plans.outcome import FAILURE, SUCCESS
from broadsheet.schemas import BATCH_KEY, SEARCH_KEY
from broadsheet.session import checkpoint
from broadsheet.sources.responses import RESPONSE_ORDER, decode, decode_valid_responses

TOO_MANY_REQUESTS = 429


def _classify_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated calls with a ``good`` flag and the given decoded columns. Bodies are never shuffled."""
    is_valid = F.col("reason").isNull().alias("good")
    return decode(calls).select("response_id", is_valid, *columns).distinct()


def parse_response_envelopes(calls: DataFrame) -> DataFrame:
    """Return each valid response's status, reported total (null on 32-bit overflow) and article count."""
    columns = [
        "response_id",
        "status",
        F.col("total_results").try_cast("int"),
        "article_count",
    ]
    return decode_valid_responses(calls).select(columns).distinct()


def compute_daily_fetch_health(calls: DataFrame) -> DataFrame:
    """Count calls, failures by type and fetched articles per UTC fetch date."""
    reason, code = F.col("reason"), F.col("code")
    classified_calls = _classify_calls(
        calls, "fetched_at", "code", "reason", "article_count"
    )
    return classified_calls.groupBy(utc_day("fetched_at").alias("fetch_date")).agg(
        F.count("*").alias("calls"),
        F.count_if("good").alias("good"),
        F.count_if(reason == "no_answer").alias("no_answer"),
        F.count_if(code == TOO_MANY_REQUESTS).alias("rate_limited"),
        F.count_if((reason == "http_error") & (code != TOO_MANY_REQUESTS)).alias(
            "http_errors"
        ),
        F.count_if(reason == "malformed").alias("malformed"),
        (F.count("reason") / F.count("*")).alias("failure_rate"),
        F.coalesce(F.sum("article_count"), F.lit(0)).alias("articles"),
    )


def find_failure_recoveries(calls: DataFrame) -> DataFrame:
    """For each failed call, find the first strictly later success in its batch and the time to recovery.

    ``needs_refetch`` flags batches that never had a valid response. Calls are scanned newest first
    in sorted slices, which spreads a retry storm on one batch across tasks and avoids a pairwise join.
    """
    # Failures sort first on timestamp ties, so a simultaneous success does not count as a recovery.
    newest_first = [F.desc("fetched_at"), "good", "response_id"]
    sliced = sort_into_slices(
        _classify_calls(calls, *BATCH_KEY, "fetched_at"), [*BATCH_KEY, *newest_first]
    )
    success = F.when(F.col("good"), F.struct(*RESPONSE_ORDER))
    partition_keys = [SLICE_COLUMN, *BATCH_KEY]

    batch_window = Window.partitionBy(*BATCH_KEY)
    later_slices_window = batch_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_summaries = sliced.groupBy(partition_keys).agg(F.min(success).alias("first"))
    slice_summaries = slice_summaries.select(
        *partition_keys,
        F.min("first").over(later_slices_window).alias("beyond"),
        F.min("first").over(batch_window).isNull().alias("needs_refetch"),
    )
    next_success_in_slice = F.min(success).over(
        Window.partitionBy(partition_keys).orderBy("_seq")
    )
    failed_calls = sliced.withColumn("nearby", next_success_in_slice).filter(
        ~F.col("good")
    )
    recovery = F.least("nearby", "beyond")
    return join_null_safe(failed_calls, slice_summaries, partition_keys).select(
        "response_id",
        recovery["response_id"].alias("recovered_by"),
        seconds_between("fetched_at", recovery["fetched_at"]).alias("wait_seconds"),
        "needs_refetch",
    )


def _summarize_pages(calls: DataFrame) -> DataFrame:
    """Return the counts from each requested batch's ``loaded`` response, if any, and its ``last_call``."""
    valid_response_order = F.when(F.col("reason").isNull(), F.struct(*RESPONSE_ORDER))
    by_batch = decode(calls).groupBy(*BATCH_KEY)
    return by_batch.agg(
        F.max_by(
            F.struct("total_results", "article_count"), valid_response_order
        ).alias("loaded"),
        F.max(F.struct(*RESPONSE_ORDER, "page_size")).alias("last_call"),
    )


def _summarize_searches(pages: DataFrame) -> DataFrame:
    """Aggregate pages per search. The reported total and page length come from the lowest loaded page."""
    first_loaded_page = F.min_by(
        "loaded", F.when(F.col("loaded").isNotNull(), F.col("page"))
    )
    total = first_loaded_page["total_results"]
    page_length = F.nullif(first_loaded_page["article_count"], F.lit(0))
    pages_needed = F.call_function("div", total, page_length) + (
        total % page_length > 0
    ).cast("long")
    return pages.groupBy(*SEARCH_KEY).agg(
        F.count("loaded").alias("pages_loaded"),
        F.coalesce(F.sum("loaded.article_count"), F.lit(0)).alias("articles_loaded"),
        total.alias("total_results"),
        pages_needed.alias("pages_needed"),
        F.max("page").alias("highest_page"),
        F.max("last_call")["page_size"].alias("page_size"),
    )


def compute_search_completeness(calls: DataFrame) -> DataFrame:
    """Compare each search's loaded articles with the API's reported total, and count the pages a full load needs."""
    is_complete = F.coalesce(
        F.col("articles_loaded") >= F.col("total_results"), F.lit(False)
    )
    metrics = ["pages_loaded", "articles_loaded", "total_results", "pages_needed"]
    return _summarize_searches(_summarize_pages(calls)).select(
        "phrase", "batch_date", *metrics, is_complete.alias("complete")
    )


def pending_requests(calls: DataFrame) -> DataFrame:
    """Find each search's missing page ranges, with the request for the first page of each range.

    A search needs pages 1 through the highest page requested or implied by its reported total.
    That range emits a start (+1) and an end (-1) boundary, and every loaded page ends one gap and
    starts the next. Boundaries between adjacent loaded pages cancel out, so the window processes
    only gap endpoints and the cost does not depend on the reported number of pages.
    """
    pages = checkpoint(_summarize_pages(calls))
    searches = _summarize_searches(pages)
    page = F.col("page").cast("long")
    last_page = F.greatest("pages_needed", F.col("highest_page").cast("long"), F.lit(1))
    exclusive_end = F.coalesce(F.try_add(last_page, F.lit(1)), last_page)

    def build_boundaries(df: DataFrame, start: Column, end: Column) -> DataFrame:
        signed_endpoints = F.stack(
            F.lit(2), start.cast("long"), F.lit(1), end, F.lit(-1)
        )
        return df.select(*SEARCH_KEY, signed_endpoints.alias("at", "sign"))

    loaded = pages.filter(F.col("loaded").isNotNull() & (page >= 1))
    boundaries = build_boundaries(searches, F.lit(1), exclusive_end).unionByName(
        build_boundaries(loaded, page + 1, page)
    )
    endpoints = (
        boundaries.groupBy(*SEARCH_KEY, "at")
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
    )
    next_endpoint = F.lead("at").over(Window.partitionBy(*SEARCH_KEY).orderBy("at"))
    missing_ranges = endpoints.withColumn("last_page", next_endpoint - 1).filter(
        F.col("sign") > 0
    )
    return join_null_safe(
        missing_ranges, searches.select(*SEARCH_KEY, "page_size"), SEARCH_KEY
    ).select(
        "phrase",
        "batch_date",
        F.col("at").alias("first_page"),
        "last_page",
        build_request_query("phrase", "batch_date", "page_size", "at").alias("request"),
    )


def find_missing_date_ranges(articles: DataFrame) -> DataFrame:
    """Find the missing date ranges between each phrase's first and last batch date."""
    loaded_dates = articles.select("phrase", "batch_date").distinct()
    previous_date = F.lag("batch_date").over(
        Window.partitionBy("phrase").orderBy("batch_date")
    )
    gaps = loaded_dates.select(
        "phrase",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("batch_date", 1).alias("gap_end"),
        (F.datediff("batch_date", previous_date) - 1).alias("days"),
    )
    return gaps.filter(F.col("days") > 0)


def compute_run_outcomes(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Classify each logged run as SUCCESS or FAILURE, with the first matching failure reason."""
    return compute_outcomes_from_classified_calls(
        runs, _classify_calls(calls, "run_id", "article_count")
    )


def compute_outcomes_from_classified_calls(
    runs: DataFrame, classified_calls: DataFrame
) -> DataFrame:
    """Like ``compute_run_outcomes``, but takes one row per call with ``run_id``, ``good`` and ``article_count``."""
    call_stats = classified_calls.groupBy("run_id").agg(
        F.every("good").alias("all_good"), F.sum("article_count").alias("articles")
    )
    name_checks = [
        F.col(name).rlike(rf"\A{NAME_PATTERN}\z")
        for name in ("database_name", "table_name")
    ]
    reason = (
        F.when(is_blank("phrase"), "bad_phrase")
        .when(~is_date(F.col("run_date")), "bad_date")
        .when(~F.coalesce(name_checks[0] & name_checks[1], F.lit(False)), "bad_name")
        .when(~F.col("has_key"), "no_key")
        .when(F.col("all_good").isNull(), "no_response")
        .when(~F.col("all_good"), "bad_response")
    )
    classified_runs = runs.join(call_stats, "run_id", "left").withColumn(
        "reason", reason
    )
    succeeded = F.col("reason").isNull()
    return classified_runs.select(
        "run_id",
        F.when(succeeded, SUCCESS).otherwise(FAILURE).alias("outcome"),
        "reason",
        F.when(succeeded, F.col("articles")).otherwise(0).alias("articles"),
    )
