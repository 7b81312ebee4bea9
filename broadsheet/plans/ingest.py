"""Ingestion jobs that load logged responses, saved files or archive search results and build the daily report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.arguments import (
    Day,
    JobRejectedError,
    check_date,
    validate_pagination,
    check_phrase,
)
from broadsheet.functions.times import utc_day
from broadsheet.operators import report, search
from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.operators.ordering import with_positions
from broadsheet.plans.outcome import RunResult, run_job
from broadsheet.plans.store import ArticleStore
from broadsheet.schemas import (
    ARTICLE_SCHEMA,
    BATCH_KEY,
    LOADED_ROW_SCHEMA,
    LONG,
    ORIGIN_SCHEMA,
    REJECT_SCHEMA,
    REQUEST_ID,
    SEARCH_KEY,
    build_schema,
)
from broadsheet.session import checkpoint, scratch_space
from broadsheet.sources import files, responses


def load_responses(
    store: ArticleStore, calls: DataFrame, *, require_good: bool = False
) -> DataFrame:
    """Load the latest valid response for each batch and quarantine rejected records.

    A valid response with no articles clears its batch. Failed calls and late-arriving responses
    older than the one already loaded change no batch, so the log can be loaded in parts and in
    any order. Returns the keys of the replaced batches.
    """
    ledger = store.applied_responses
    with scratch_space(store.spark) as materialize:
        parsed_df = materialize(responses.parse_deliveries(calls))
        selected_df = broadcast_if_small(
            ledger.compare(responses.select_deliveries_to_load(parsed_df))
        )
        _quarantine_rejects(
            store,
            responses.get_rejected_records(
                join_null_safe(parsed_df, selected_df, ["delivery"], "left_semi")
            ),
        )
        valid_df = selected_df.filter(F.col("reason").isNull())
        if require_good and valid_df.isEmpty():
            raise JobRejectedError(
                "no_good_response", "nothing to load for the phrase and date"
            )
        latest_df = valid_df.filter(~F.col("outdated"))
        articles = responses.get_accepted_articles(
            join_null_safe(parsed_df, latest_df, ["delivery"], "left_semi")
        )
        store.load(articles.select(LOADED_ROW_SCHEMA.names), batches=latest_df)
    ledger.add(latest_df)
    return latest_df.select(*BATCH_KEY)


def read_rejects(store: ArticleStore) -> DataFrame:
    """Read the quarantined responses and individual articles, each with its rejection reason and raw text."""
    return files.read_parquet(store.spark, store.folder("rejected"), REJECT_SCHEMA)


def _quarantine_rejects(store: ArticleStore, rejects: DataFrame) -> None:
    """Append only the rejects that are not already stored, so reruns are idempotent."""
    join_keys = ["response_id", "position"]
    new_rejects = join_null_safe(
        rejects, read_rejects(store).select(join_keys), join_keys, "left_anti"
    )
    files.append(files.rebalance_by_partition(new_rejects), store.folder("rejected"))


def load_search(
    store: ArticleStore,
    archive: DataFrame,
    phrase: str,
    first_day: Day,
    last_day: Day,
    page_size: int = search.PAGE_SIZE,
    page: int = 1,
    sort_by: str = "published_at",
) -> None:
    """Search the archive and load the requested ``page`` of each day's matches as one batch.

    Matches are ordered by ``published_at``, newest first, or by ``relevance``. If a day in the range
    has no such page, its batch is cleared, as it would be by an empty response.
    """
    first_day = check_date(first_day)
    last_day = check_date(last_day)
    validate_pagination(page, page_size)
    batch_cols = {"phrase": F.lit(phrase), "page": F.lit(page)}
    matches = search.search(archive, phrase, first_day, last_day).withColumns(
        batch_cols | {"batch_date": utc_day("published_at"), "fetch_id": F.lit(None)}
    )
    if search.validate_sort_key(sort_by) == "relevance":
        matches = matches.withColumn(
            sort_by, search.relevance_score(archive, F.lower(F.lit(phrase)))
        )
    page_df = search.take_page(
        matches, page, page_size, group=("batch_date",), sort_by=sort_by
    )
    daily_batches = store.spark.range(
        max((last_day - first_day).days + 1, 0)
    ).withColumns(
        batch_cols
        | {"batch_date": F.date_add(F.lit(first_day), F.col("id").cast("int"))}
    )
    store.load(
        checkpoint(page_df.select(LOADED_ROW_SCHEMA.names)), batches=daily_batches
    )


def load_saved_searches(
    store: ArticleStore,
    archive: DataFrame,
    searches: DataFrame,
    batch_date: Day,
    sort_by: str = "published_at",
) -> DataFrame:
    """Load each saved search's requested page as a batch for ``batch_date`` and return the batch keys.

    Adds ``request_id``, the search id, to the table as part of the batch key, so two searches for the
    same phrase never overwrite each other. A row's ``position`` is its rank among all matches.
    """
    batch_date = check_date(batch_date)
    by_relevance = search.validate_sort_key(sort_by) == "relevance"
    pages = (search.run_searches_by_relevance if by_relevance else search.run_searches)(
        archive, searches
    )
    pages = broadcast_if_small(pages.select("search_id", "position", "article_id"))
    batches = search.filter_paged_searches(searches).select(
        "search_id",
        F.col("search_id").alias(REQUEST_ID),
        F.col("needle").alias("phrase"),
        F.lit(batch_date).alias("batch_date"),
        F.col("wanted_page").cast("int").alias("page"),
    )
    matched_articles = join_null_safe(
        archive.drop(*BATCH_KEY, REQUEST_ID, *ORIGIN_SCHEMA.names),
        pages,
        ["article_id"],
        "left_semi",
    )
    batch_rows = join_null_safe(
        pages, matched_articles.dropDuplicates(["article_id"]), ["article_id"]
    ).join(batches, "search_id")
    batch_rows = checkpoint(
        batch_rows.withColumn("fetch_id", F.col("search_id")).select(
            *LOADED_ROW_SCHEMA.names, REQUEST_ID
        )
    )
    store.check_raw_zone()
    store.clean.add_columns(build_schema(**{REQUEST_ID: LONG}))
    store.load(batch_rows, batches)
    return batches.select(*BATCH_KEY, REQUEST_ID)


def publish_report(store: ArticleStore) -> DataFrame:
    """Overwrite the published report with the current one and return its JSON lines in day order.

    If the store has a materialized report, the table is not rescanned.
    """
    report_df = (
        store.report.read()
        if store.report.exists()
        else report.sort_report(store.report_rows(store.clean.read()))
    )
    lines = files.overwrite_text_partition(
        report.to_json_lines(report_df), store.folder("report_json"), "report", "daily"
    )
    return lines.orderBy(
        [F.get_json_object("value", f"$.{key}") for key in report.REPORT_ORDER]
    )


def ingest_and_report(
    store: ArticleStore,
    calls: DataFrame,
    phrase: str | None = None,
    batch_date: Day | None = None,
    *,
    incremental: bool = False,
) -> DataFrame:
    """Load logged responses, publish the table, and return its full daily report as JSON lines.

    ``phrase`` and ``batch_date`` filter the log to one search, which must then have a valid response.
    By default the table is rebuilt from the whole raw zone. An ``incremental`` run publishes only its
    own batches, and materializes the report so that only the affected days are recomputed.
    The job is idempotent.
    """
    if phrase is not None:
        calls = calls.filter(F.col("phrase") == check_phrase(phrase))
    if batch_date is not None:
        calls = calls.filter(F.col("batch_date") == check_date(batch_date))
    loaded_batches = load_responses(
        store, calls, require_good=phrase is not None or batch_date is not None
    )
    if incremental:
        store.publish_batches(loaded_batches)
        if not store.report.exists():
            store.store_report()
    else:
        store.publish()
    return publish_report(store)


def search_and_report(
    store: ArticleStore,
    archive: DataFrame,
    phrase: str,
    first_day: Day,
    last_day: Day,
    page_size: int = search.PAGE_SIZE,
    page: int = 1,
    sort_by: str = "published_at",
) -> DataFrame:
    """Like ``ingest_and_report``, but load archive search results instead of API responses."""
    load_search(store, archive, phrase, first_day, last_day, page_size, page, sort_by)
    store.publish()
    return publish_report(store)


def run_ingest(
    calls: DataFrame,
    root: str,
    database: str,
    table: str,
    phrase: str | None = None,
    batch_date: Day | None = None,
) -> RunResult:
    """Run end-to-end ingestion for a scheduler, returning SUCCESS with the report or FAILURE with a reason.

    All arguments are validated before anything is written.
    """

    def run() -> DataFrame:
        store = ArticleStore(calls.sparkSession, root, database, table)
        return ingest_and_report(store, calls, phrase, batch_date)

    return run_job(run)


def split_responses(calls: DataFrame, output_dir: str) -> DataFrame:
    """Write each call once, to ``outcome=accepted`` or ``outcome=rejected`` in a new ``folder``.

    Rejected calls keep their body and get a ``reason``, and an ``error`` text for error codes.
    Returns both outputs as they were written.
    """
    classified_df = responses.decode(calls.dropDuplicates(["response_id"])).select(
        *calls.columns,
        "reason",
        responses.format_http_error().alias("error"),
        F.when(F.col("reason").isNull(), "accepted")
        .otherwise("rejected")
        .alias("outcome"),
    )
    return files.create(classified_df, output_dir, ["outcome"])


def load_response_files(
    spark: SparkSession, input_dir: str, output_dir: str, *, whole_files: bool = False
) -> DataFrame:
    """Parse response files, writing articles to ``articles`` and malformed lines to ``bad_lines``.

    Both are new directories under ``output_dir``. Returns counts of lines, bad lines, articles and
    articles with a source id per batch date. With ``whole_files``, each file counts as one line.
    """
    lines = responses.read_response_lines(spark, input_dir, whole_files=whole_files)
    bad_line = F.when(F.col("entries").isNull(), F.col("line")).alias("line")
    is_entry = F.col("position").isNotNull()
    with scratch_space(spark) as materialize:
        parsed_df = materialize(
            responses.parse_entries(lines.select("batch_date", bad_line, "entries"))
        )
        files.create(
            parsed_df.select("batch_date", "line").dropna(subset="line"),
            f"{output_dir}/bad_lines",
        )
        files.create(
            parsed_df.filter(is_entry).drop("line", "entry"), f"{output_dir}/articles"
        )
        counts = parsed_df.groupBy("batch_date").agg(
            F.count_if(~is_entry | (F.col("position") == 1)).alias("lines"),
            F.count("line").alias("bad_lines"),
            F.count("position").alias("articles"),
            F.count("source.id").alias("with_source_id"),
        )
        return checkpoint(counts)


def assemble_searches(calls: DataFrame) -> DataFrame:
    """Combine the entries from all loaded pages of each search into one list, numbered by ``position``.

    Results can shift during pagination, so an article may appear on two pages. ``repeated`` flags
    every occurrence of a URL after the first.
    """
    entries = responses.explode_articles(responses.get_latest_valid_responses(calls))
    page_entries = entries.select(
        *BATCH_KEY, F.col("position").alias("place"), *ARTICLE_SCHEMA.names
    )
    numbered_df = with_positions(page_entries, ["page", "place"], SEARCH_KEY).drop(
        "place"
    )
    url_key = [*SEARCH_KEY, "url"]
    by_url = numbered_df.filter(F.col("url").isNotNull()).groupBy(url_key)
    url_stats = by_url.agg(
        F.min("position").alias("first"), F.count("*").alias("times")
    )
    joined_df = join_null_safe(
        numbered_df, url_stats.filter(F.col("times") > 1).drop("times"), url_key, "left"
    )
    is_duplicate = F.coalesce(F.col("position") > F.col("first"), F.lit(False))
    return joined_df.withColumn("repeated", is_duplicate).drop("first")


def load_all_pages(calls: DataFrame, output_dir: str) -> DataFrame:
    """Write the assembled searches to a new ``output_dir``, partitioned by batch date, and read them back."""
    return files.create(
        files.rebalance_by_partition(assemble_searches(calls), "batch_date"),
        output_dir,
        ["batch_date"],
    )
