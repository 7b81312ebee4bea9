"""Command-line interface. Every command prints its result as JSON lines, then SUCCESS or FAILURE."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.analytics import quality, revisions, stories
from broadsheet.arguments import JobRejectedError
from broadsheet.models import sections, topics
from broadsheet.operators.report import sort_report, to_json_lines
from broadsheet.operators.search import PAGE_SIZE, SORT_KEYS, sort_articles
from broadsheet.plans import (
    archiving,
    audit,
    compaction,
    evolution,
    export,
    ingest,
    purge,
    reloads,
    replay,
)
from broadsheet.plans.backfill import Backfill
from broadsheet.plans.conversion import convert_to_segments
from broadsheet.plans.current_articles import (
    CurrentArticles,
    article_sightings,
    reload_sightings,
)
from broadsheet.plans.lookups import MAX_FILES, LookupCopy
from broadsheet.plans.outcome import SUCCESS, run_job
from broadsheet.plans.store import ArticleStore
from broadsheet.queries import get_all_queries
from broadsheet.schemas import DIGEST_COLUMNS
from broadsheet.session import build_session
from broadsheet.sources.dated_folders import read_dated_folders
from broadsheet.sources.raw_zone import BUCKET_BYTES
from broadsheet.sources.segmented_table import SEGMENT_BYTES
from broadsheet.sources.tables import read_with_table_schema, read_table, table_path
from broadsheet.streaming import articles, responses
from broadsheet.streaming.reloads import BatchReplacer
from broadsheet.streaming.running import StreamConfig, read_parquet_stream

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Job name -> (job class, streaming input tables, static tables read once at startup).
STREAMS = {
    "report": (articles.LiveReport, ["articles"], []),
    "hour-counts": (articles.SlidingHourCounts, ["articles"], []),
    "first-seen": (articles.LinkDeduplicator, ["articles"], []),
    "alerts": (articles.SearchAlerts, ["articles"], ["saved_searches"]),
    "bursts": (articles.PublishingBursts, ["articles"], []),
    "responses": (responses.ResponseLoader, ["responses"], []),
    "unanswered": (responses.UnansweredRuns, ["job_runs", "responses"], []),
}

# The analyses that run on a published table.
ANALYSES = {
    "stories": stories.story_clusters,
    "syndication": stories.syndicated_stories,
    "influence": stories.source_influence,
    "revisions": revisions.revision_history,
    "versions": revisions.stored_versions,
    "quality": quality.quality_profile,
    "topics": topics.discover_topics,
}


def _open_store(spark: SparkSession, args: argparse.Namespace) -> ArticleStore:
    sizes = {
        "buckets": args.buckets,
        "bucket_bytes": args.bucket_mb << 20,
        "segment_bytes": args.segment_mb << 20,
    }
    segmented = args.segmented or getattr(args, "incremental", False)
    return ArticleStore(
        spark,
        args.root,
        args.database,
        args.table,
        digests=args.digests,
        segmented=segmented,
        **sizes,
    )


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> DataFrame | None:
    if args.output:
        result_df.write.parquet(args.output)
        return None
    return to_json_lines(result_df.limit(args.lines))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest logged responses, then publish the table and its report."""
    responses_df = read_with_table_schema(spark, args.responses, "responses")
    store = _open_store(spark, args)
    return ingest.ingest_and_report(
        store, responses_df, args.phrase, args.date, incremental=args.incremental
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one page of archive search results per day, then publish the table and its report."""
    archive_df = read_with_table_schema(spark, args.archive, "articles")
    store = _open_store(spark, args)
    date_range = (args.first_day, args.last_day)
    pagination = (args.page_size, args.page, args.sort_by)
    return ingest.search_and_report(
        store, archive_df, args.phrase, *date_range, *pagination
    )


def _load_searches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the requested page of each saved search, then publish the table and its report."""
    archive_df = read_with_table_schema(spark, args.archive, "articles")
    searches_df = read_with_table_schema(spark, args.searches, "saved_searches")
    store = _open_store(spark, args)
    store.publish_batches(
        ingest.load_saved_searches(
            store, archive_df, searches_df, args.date, args.sort_by
        )
    )
    return ingest.publish_report(store)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill a full archive and publish the report. Resumes an interrupted run."""
    store = _open_store(spark, args)
    Backfill(store, args.name).run(
        read_with_table_schema(spark, args.archive, "articles")
    )
    return ingest.publish_report(store)


def _import_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import historical data from per-date directories and publish the report. Resumes an interrupted run."""
    store = _open_store(spark, args)
    Backfill(store, args.name).run(read_dated_folders(spark, args.history, args.phrase))
    if args.view:
        store.clean.create_service_view(args.view)
    return ingest.publish_report(store)


def _reload(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace stored batches with newer fetches and publish the report."""
    store = _open_store(spark, args)
    reload_fn = (
        reloads.apply_reloads if args.rebuild else reloads.apply_reloads_incrementally
    )
    reload_fn(store, read_with_table_schema(spark, args.reloads, "reloads"))
    return ingest.publish_report(store)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Generate the report for a stored table."""
    store = _open_store(spark, args)
    articles_df = store.clean.open()
    date_filter = None
    if args.month:
        articles_df = store.clean.read_month(*args.month)
        date_filter = F.substring("date_col", 1, 7) == "-".join(args.month)
    return to_json_lines(
        sort_report(store.report_rows(articles_df, date_filter, args.label))
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild a stored table from its raw zone without downtime and publish the report."""
    store = _open_store(spark, args)
    if not store.raw.exists():
        raise JobRejectedError("no_raw_zone", store.raw.path)
    store.publish()
    return ingest.publish_report(store)


def _convert_to_segments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate a month-partitioned table to the segmented layout without downtime. Resumes an interrupted run."""
    convert_to_segments(_open_store(spark, args))


def _load_articles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load parsed articles, add any new columns to the table schema, and publish the report."""
    store = _open_store(spark, args)
    evolution.load_with_new_columns(
        store, spark.read.option("mergeSchema", "true").parquet(args.articles)
    )
    return ingest.publish_report(store)


def _archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Archive a table's batches from before a cutoff date. The report still includes them."""
    store = _open_store(spark, args)
    archiving.archive_batches(store, args.before)
    return to_json_lines(archiving.count_rows_by_location(store).orderBy("date_col"))


def _build_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the search index of a stored table. Later loads keep it up to date."""
    store = _open_store(spark, args)
    store.clean.open()
    store.search_index.build()


def _find(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Use the search index to find all stored articles that contain a phrase."""
    matches_df = _open_store(spark, args).search_index.find(
        args.phrase, args.first_day, args.last_day
    )
    return _output_result(sort_articles(matches_df.drop(*DIGEST_COLUMNS)), args)


def _build_lookup_copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of a stored table optimized for lookups by source, time and URL."""
    lookup_copy = LookupCopy(_open_store(spark, args))
    months = (
        lookup_copy.stale_months()
        if args.stale
        else args.month and map(tuple, args.month)
    )
    lookup_copy.write(args.max_files, months, args.z_order)


def _look_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Query the lookup copy by source, time range, URL or any other column value."""
    lookup_copy = LookupCopy(_open_store(spark, args))
    if args.time:
        matches_df = lookup_copy.by_time(*args.time)
    elif args.value:
        matches_df = lookup_copy.by_value(*args.value)
    else:
        matches_df = (
            lookup_copy.by_source(args.source)
            if args.url is None
            else lookup_copy.by_url(args.url)
        )
    return _output_result(matches_df, args)


def _store_digests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a table's running digests as offsets. Later loads keep them up to date."""
    store = _open_store(spark, args)
    store.clean.open()
    store.store_digests()


def _rebuild_digests(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Rebuild both running digests for the given articles from their stored offsets."""
    article_ids_df = spark.range(1).select(
        F.explode(F.lit(args.article_ids).cast("array<long>")).alias("article_id")
    )
    return _output_result(
        _open_store(spark, args)
        .compact_digests.digests(article_ids_df)
        .orderBy("article_id"),
        args,
    )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run an analysis over a stored table."""
    return _output_result(
        ANALYSES[args.analysis](_open_store(spark, args).clean.open()), args
    )


def _predict_sections(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    """Predict the section of every article in a stored table using a saved model."""
    predictions_df = sections.predict(
        _open_store(spark, args).clean.open(), PipelineModel.load(args.model)
    )
    return _output_result(
        predictions_df.select("article_id", "url", "predicted_section"), args
    )


def _compact_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a stored table's monthly partitions in place into time-ordered files."""
    months = args.month and map(tuple, args.month)
    compaction.compact_table(
        _open_store(spark, args), months, args.max_files, in_use=args.in_use
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export selected columns of a stored table as JSON lines, overwriting any export with the same name."""
    column_specs = [spec.partition("=") for spec in args.columns]
    renames = {old: new for old, separator, new in column_specs if separator}
    export.export_table(
        _open_store(spark, args),
        args.delivery,
        [old for old, *_ in column_specs],
        renames,
    )


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Purge one publisher from a stored table, its digests and its published report."""
    store = _open_store(spark, args)
    store.clean.open()
    purge.purge_source(store, args.source_id)
    ingest.publish_report(store)


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile each month of the clean table against the raw zone."""
    audit_fn = audit.repair if args.repair else audit.compare_zones
    return to_json_lines(audit_fn(_open_store(spark, args)).orderBy("year", "month"))


def _load_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load articles from saved response files and quarantine malformed records."""
    counts_df = ingest.load_response_files(
        spark, args.inbox, args.output, whole_files=args.whole_files
    )
    return to_json_lines(counts_df.orderBy("batch_date"))


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay logged job runs, each into its target database and table."""
    replay.replay_runs(
        read_with_table_schema(spark, args.runs, "job_runs"),
        read_with_table_schema(spark, args.responses, "responses"),
        args.output,
    )


def _train_sections(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a section classifier on all editor-assigned labels and save the model."""
    articles_df = read_with_table_schema(spark, args.archive, "articles")
    labels_df = read_with_table_schema(spark, args.labels, "section_labels")
    model = sections.train(articles_df, labels_df, args.min_articles)
    if model is None:
        raise JobRejectedError("no_labels", args.labels)
    model.save(args.model)


def _upsert_by_url(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert fetched articles into a table with one current row per URL."""
    to_updates = reload_sightings if args.kind == "reloads" else article_sightings
    CurrentArticles(spark, args.current, args.buckets).merge(
        to_updates(read_with_table_schema(spark, args.fetches, args.kind))
    )


def _compact_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a compacted copy of an archive, partitioned by month and sorted by time."""
    compaction.compact(
        read_with_table_schema(spark, args.archive, "articles"),
        args.output,
        args.partitions,
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job over incoming files. Resumes from its checkpoint."""
    job_class, streaming_tables, static_tables = STREAMS[args.job]
    inputs = [
        read_parquet_stream(spark, table_path(args.data_dir, name), name)
        for name in streaming_tables
    ]
    inputs += [read_table(spark, args.data_dir, name) for name in static_tables]
    job = job_class(spark, f"{args.output}/result")
    job.start(
        *inputs, StreamConfig(f"{args.output}/progress", args.every)
    ).awaitTermination()
    return to_json_lines(job.read().limit(args.lines))


def _stream_reloads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that applies incoming reloads. Resumes from its checkpoint."""
    store = _open_store(spark, args)
    stream_config = StreamConfig(f"{store.folder('progress')}/reloads", args.every)
    job = BatchReplacer(store, publish=args.publish)
    job.start(
        read_parquet_stream(spark, args.inbox, "reloads"), stream_config
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a predefined query over a directory of tables."""
    return _output_result(get_all_queries()[args.name](spark, args.data_dir), args)


def _add_command(commands, name: str, run: Command) -> argparse.ArgumentParser:
    parser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    return parser


def _add_store_command(commands, name: str, run: Command) -> argparse.ArgumentParser:
    parser = _add_command(commands, name, run)
    parser.add_argument("--root", required=True, help="folder that holds all zones")
    parser.add_argument("--database", required=True)
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--buckets",
        type=int,
        help="the fewest buckets with which a new batch date starts",
    )
    parser.add_argument(
        "--bucket-mb",
        type=int,
        default=BUCKET_BYTES >> 20,
        help="at which a raw bucket is split",
    )
    parser.add_argument(
        "--segmented",
        action="store_true",
        help="lay a new table out for incremental loads",
    )
    parser.add_argument(
        "--segment-mb",
        type=int,
        default=SEGMENT_BYTES >> 20,
        help="to which a segment is filled",
    )
    parser.add_argument(
        "--no-digests",
        dest="digests",
        action="store_false",
        help="leave the running digests null; they grow with the square of a batch's size",
    )
    return parser


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--lines", type=int, default=20, help="rows to print without --output"
    )


def _add_schedule_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every", help='keep running, such as "1 minute"; else stop once caught up'
    )


def _add_store_commands(commands) -> None:
    add_command = partial(_add_store_command, commands)

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("responses", help="Parquet log of responses")
    ingest_parser.add_argument("--phrase", help="load only this phrase")
    ingest_parser.add_argument("--date", help="load only this batch date, yyyy-MM-dd")
    ingest_parser.add_argument(
        "--incremental",
        action="store_true",
        help="publish only these batches; implies --segmented",
    )

    search_parser = add_command("search", _search)
    search_parser.add_argument("archive", help="Parquet table of articles")
    search_parser.add_argument("phrase")
    search_parser.add_argument("first_day", help="yyyy-MM-dd")
    search_parser.add_argument("last_day", help="yyyy-MM-dd, included")
    search_parser.add_argument("--sort-by", choices=SORT_KEYS, default=SORT_KEYS[0])
    search_parser.add_argument("--page-size", type=int, default=PAGE_SIZE)
    search_parser.add_argument("--page", type=int, default=1)

    load_searches_parser = add_command("load-searches", _load_searches)
    load_searches_parser.add_argument("archive", help="Parquet table of articles")
    load_searches_parser.add_argument(
        "searches", help="Parquet table of saved searches"
    )
    load_searches_parser.add_argument(
        "date", help="the batch date under which the pages are stored, yyyy-MM-dd"
    )
    load_searches_parser.add_argument(
        "--sort-by", choices=SORT_KEYS, default=SORT_KEYS[0]
    )

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument("archive", help="Parquet table of articles")
    backfill_parser.add_argument(
        "--name", default="archive", help="under which progress is kept"
    )

    import_parser = add_command("adopt", _import_history)
    import_parser.add_argument(
        "history", help="folder with a subfolder of Parquet files per date"
    )
    import_parser.add_argument(
        "phrase", help="the phrase that this history was fetched for"
    )
    import_parser.add_argument(
        "--name", default="adopted", help="under which progress is kept"
    )
    import_parser.add_argument(
        "--view", help="also create this view, with the service's column names"
    )

    reload_parser = add_command("reload", _reload)
    reload_parser.add_argument("reloads", help="Parquet table of reloads")
    reload_parser.add_argument(
        "--rebuild", action="store_true", help="rewrite untouched months too"
    )

    stream_parser = add_command("follow-reloads", _stream_reloads)
    stream_parser.add_argument(
        "inbox", help="folder in which Parquet files of reloads arrive"
    )
    stream_parser.add_argument(
        "--publish", action="store_true", help="keep the clean table current too"
    )
    _add_schedule_args(stream_parser)

    report_parser = add_command("report", _report)
    report_parser.add_argument("--month", nargs=2, metavar=("YYYY", "MM"))
    report_parser.add_argument(
        "--label", choices=["following", "counted"], default="following"
    )

    analyse_parser = add_command("analyse", _analyse)
    analyse_parser.add_argument("analysis", choices=list(ANALYSES))
    _add_output_args(analyse_parser)

    predict_parser = add_command("predict-sections", _predict_sections)
    predict_parser.add_argument("model", help="folder that train-sections wrote")
    _add_output_args(predict_parser)

    compact_parser = add_command("compact-table", _compact_table)
    compact_parser.add_argument(
        "--month",
        nargs=2,
        action="append",
        metavar=("YYYY", "MM"),
        help="by default all",
    )
    compact_parser.add_argument("--max-files", type=int, help="files per month")
    compact_parser.add_argument(
        "--in-use",
        action="store_true",
        help="switch readers over, and keep the old files",
    )

    export_parser = add_command("export", _export)
    export_parser.add_argument("delivery", help="name of the delivery")
    export_parser.add_argument("columns", nargs="+", metavar="column[=new_name]")

    add_command("purge", _purge).add_argument("source_id")

    audit_parser = add_command("audit", _audit)
    audit_parser.add_argument(
        "--repair", action="store_true", help="rewrite the months that differ"
    )


def _add_maintenance_commands(commands) -> None:
    add_command = partial(_add_store_command, commands)

    add_command("publish", _publish)
    add_command("convert", _convert_to_segments)
    add_command("load-articles", _load_articles).add_argument(
        "articles", help="Parquet table of articles"
    )
    add_command("archive", _archive).add_argument(
        "before", help="the first batch date that stays, yyyy-MM-dd"
    )
    add_command("index", _build_index)

    find_parser = add_command("find", _find)
    find_parser.add_argument("phrase")
    find_parser.add_argument("--first-day", help="yyyy-MM-dd")
    find_parser.add_argument("--last-day", help="yyyy-MM-dd, included")
    _add_output_args(find_parser)

    lookup_copy_parser = add_command("lay-out", _build_lookup_copy)
    month_group = lookup_copy_parser.add_mutually_exclusive_group()
    month_group.add_argument(
        "--month",
        nargs=2,
        action="append",
        metavar=("YYYY", "MM"),
        help="by default all",
    )
    month_group.add_argument(
        "--stale",
        action="store_true",
        help="only the months that changed since they were copied",
    )
    lookup_copy_parser.add_argument(
        "--max-files",
        type=int,
        help=f"files per month; by default as before, or {MAX_FILES}",
    )
    lookup_copy_parser.add_argument(
        "--z-order",
        nargs="*",
        metavar="COLUMN",
        help="cluster by these; without any, in tiles",
    )

    lookup_parser = add_command("look-up", _look_up)
    key_group = lookup_parser.add_mutually_exclusive_group(required=True)
    key_group.add_argument("--source", help="a source id")
    key_group.add_argument(
        "--time",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("FROM", "BEFORE"),
        help="ISO times",
    )
    key_group.add_argument("--url")
    key_group.add_argument("--value", nargs=2, metavar=("COLUMN", "VALUE"))
    _add_output_args(lookup_parser)

    add_command("store-digests", _store_digests)
    digests_parser = add_command("digests", _rebuild_digests)
    digests_parser.add_argument("article_ids", nargs="+", type=int)
    _add_output_args(digests_parser)


def _add_folder_commands(commands) -> None:
    add_command = partial(_add_command, commands)

    load_files_parser = add_command("load-files", _load_files)
    load_files_parser.add_argument(
        "inbox", help="folder of batch_date=<date> folders, with one body per line"
    )
    load_files_parser.add_argument("output", help="new folder")
    load_files_parser.add_argument(
        "--whole-files", action="store_true", help="each file is one body"
    )

    replay_parser = add_command("replay", _replay)
    replay_parser.add_argument("runs", help="Parquet log of runs")
    replay_parser.add_argument("responses", help="Parquet log of responses")
    replay_parser.add_argument("output", help="folder of the replayed tables")

    train_parser = add_command("train-sections", _train_sections)
    train_parser.add_argument("archive", help="Parquet table of articles")
    train_parser.add_argument("labels", help="Parquet table of section labels")
    train_parser.add_argument("model", help="new folder")
    train_parser.add_argument(
        "--min-articles",
        type=int,
        default=sections.MIN_ARTICLES,
        help="that must have a word",
    )

    upsert_parser = add_command("merge-links", _upsert_by_url)
    upsert_parser.add_argument(
        "--buckets", type=int, help="folders per month in a new table"
    )
    upsert_parser.add_argument("kind", choices=["articles", "reloads"])
    upsert_parser.add_argument("fetches", help="Parquet table of that kind")
    upsert_parser.add_argument("current", help="folder of the table; created if absent")

    compact_parser = add_command("compact", _compact_archive)
    compact_parser.add_argument("archive", help="Parquet table of articles")
    compact_parser.add_argument("output", help="new folder")
    compact_parser.add_argument("--partitions", type=int, help="number of write tasks")

    stream_parser = add_command("follow", _run_stream)
    stream_parser.add_argument("job", choices=list(STREAMS))
    stream_parser.add_argument(
        "data_dir", help="folder of tables, each a folder in which files arrive"
    )
    stream_parser.add_argument(
        "output", help="folder for the job's result and progress"
    )
    stream_parser.add_argument(
        "--lines", type=int, default=20, help="rows to print once caught up"
    )
    _add_schedule_args(stream_parser)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir")
    _add_output_args(query_parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="broadsheet", description=__doc__)
    parser.add_argument(
        "--hive", action="store_true", help="register tables in the Hive metastore"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    _add_store_commands(commands)
    _add_maintenance_commands(commands)
    _add_folder_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session(hive=args.hive)

    def run_and_print() -> None:
        lines_df = args.run(spark, args)
        for row in lines_df.toLocalIterator() if lines_df is not None else ():
            print(row.value)

    result = run_job(run_and_print)
    print(result.outcome)
    return 0 if result.outcome == SUCCESS else 1
