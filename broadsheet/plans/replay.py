"""Replay an entire run log, loading each run into its target database and table.

    <output_dir>/articles/database_name=<d>/table_name=<t>/    enriched articles, without digests
    <output_dir>/set_aside/kind=runs/, kind=entries/           failed runs and rejected entries

A single job writes all target tables, regardless of how many the log references.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.analytics.fetches import compute_outcomes_from_classified_calls
from broadsheet.operators.enrich import enrich
from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.plans.outcome import SUCCESS
from broadsheet.schemas import LONG, RAW_ROW_SCHEMA, REJECT_SCHEMA, TEXT, build_schema
from broadsheet.session import scratch_space
from broadsheet.sources import files, responses

TABLE_KEY = ("database_name", "table_name")
ROW = build_schema(RAW_ROW_SCHEMA, database_name=TEXT, table_name=TEXT)
QUARANTINE_SCHEMA = build_schema(build_schema(run_id=LONG), REJECT_SCHEMA, kind=TEXT)


def replay_runs(runs: DataFrame, calls: DataFrame, output_dir: str) -> None:
    """Load the latest response from a successful run for each table and batch.

    Database and table names are validated before they are used in a path. The tables in
    ``output_dir`` are overwritten to match the log, so replaying is idempotent.
    """
    spark = runs.sparkSession
    with scratch_space(spark) as materialize:
        parsed = materialize(responses.parse_deliveries(calls))
        classified_calls = parsed.filter(F.coalesce("position", F.lit(1)) == 1)
        classified_calls = classified_calls.select(
            "response_id", "run_id", F.isnull("reason").alias("good"), "article_count"
        )
        outcomes = materialize(
            compute_outcomes_from_classified_calls(runs, classified_calls.distinct())
        )
        successful_runs = runs.join(
            outcomes.filter(F.col("outcome") == SUCCESS), "run_id", "left_semi"
        )
        targets = successful_runs.select(
            "run_id", *(F.lower(name).alias(name) for name in TABLE_KEY)
        )
        deliveries_to_load = responses.select_deliveries_to_load(
            join_null_safe(parsed, targets, ["run_id"]), TABLE_KEY
        )
        entries = join_null_safe(
            parsed,
            broadcast_if_small(deliveries_to_load.select("delivery", *TABLE_KEY)),
            ["delivery"],
        )

        failed_runs = outcomes.filter(F.col("outcome") != SUCCESS).select(
            "run_id", "reason", F.lit("runs").alias("kind")
        )
        rejected_entries = responses.get_rejected_records(entries).withColumn(
            "kind", F.lit("entries")
        )
        quarantine_df = failed_runs.unionByName(
            rejected_entries, allowMissingColumns=True
        ).select(QUARANTINE_SCHEMA.names)
        files.replace_single_key_partitions(
            files.rebalance_by_partition(quarantine_df, "kind"),
            f"{output_dir}/set_aside",
            "kind",
            ["runs", "entries"],
        )

        path = f"{output_dir}/articles"
        articles = enrich(
            files.rebalance_by_partition(
                responses.get_accepted_articles(entries), *TABLE_KEY
            )
        )
        existing_partitions = files.list_partitions(spark, path, TABLE_KEY)
        files.replace_touched_partitions(
            articles.select(ROW.names), path, TABLE_KEY, existing_partitions
        )


def read_replayed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the articles of all tables. Filtering on database and table name prunes the scan to one partition."""
    return files.read_parquet(spark, f"{output_dir}/articles", ROW)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the failed runs and rejected entries, each with its reason."""
    return files.read_parquet(spark, f"{output_dir}/set_aside", QUARANTINE_SCHEMA)
