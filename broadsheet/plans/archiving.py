"""Archive a table's old batches to bound rebuild cost while its report still covers every day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.arguments import Day, check_date
from broadsheet.operators.batches import get_batch_keys
from broadsheet.operators.report import count_by_day
from broadsheet.plans.store import ArticleStore
from broadsheet.schemas import BATCH_KEY
from broadsheet.sources.clean_table import Month, collect_months


def archive_batches(store: ArticleStore, cutoff_date: Day) -> set[Month]:
    """Archive all batches dated before ``cutoff_date`` and return the table months that changed.

    The archive cutoff advances only once the rows and summary are fully written, and rows are removed
    from the table only after that. The report reads each batch from one side of the cutoff, so it stays
    correct if the job is interrupted, and a rerun completes the job. The cutoff never decreases. Raw zone
    partitions before it remain in place, but no load or rebuild reads them again, so they may be expired.
    """
    cutoff_date = check_date(cutoff_date)
    store.clean.open()
    store.recover()
    archive = store.archive
    if not archive.cutoff() or archive.cutoff() < cutoff_date:
        rows_to_archive = store.raw.read_dates(
            day for day in store.raw.dates() if day < cutoff_date.isoformat()
        )
        uncommitted_keys = (
            archive.zone.read().filter(~archive.covers()).select(*BATCH_KEY)
        )
        archive.replace_batches(
            rows_to_archive,
            get_batch_keys(uncommitted_keys.union(rows_to_archive.select(*BATCH_KEY))),
        )
        archive.move_cutoff(cutoff_date)
    affected_months = collect_months(store.clean.read().filter(archive.covers()))
    store.publish_months(affected_months)
    return affected_months


def count_rows_by_location(store: ArticleStore) -> DataFrame:
    """Return the ``in_table`` and ``in_archive`` row counts for each publication day."""
    dfs_by_location = {
        "in_table": store.clean.read(),
        "in_archive": store.archive.read(),
    }
    table_counts, archive_counts = (
        count_by_day(df).withColumnRenamed("num_articles", name)
        for name, df in dfs_by_location.items()
    )
    daily_counts = table_counts.unionByName(
        archive_counts, allowMissingColumns=True
    ).fillna(0)
    return daily_counts.groupBy(F.col("day").cast("string").alias("date_col")).agg(
        *(F.sum(name).alias(name) for name in dfs_by_location)
    )
