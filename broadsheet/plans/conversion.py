"""Migrate a month-partitioned table to segments, so that replacing a batch no longer rewrites its months.

Segments are staged in a separate directory while the table stays online. No progress state is stored:
a month is complete when its rows match the source table. The job can therefore be interrupted at any
point, loads can run before it restarts, and it then copies only the missing or changed months.
"""

from pyspark.sql import functions as F

from broadsheet.arguments import JobRejectedError
from broadsheet.plans.audit import compare_months
from broadsheet.plans.compaction import MONTHS_PER_JOB
from broadsheet.plans.store import ArticleStore
from broadsheet.session import SMALL_READ_BATCH_CONF, temporary_settings
from broadsheet.sources.clean_table import (
    CleanTable,
    Month,
    month_partition_filter,
    collect_months,
)
from broadsheet.sources.segmented_table import SegmentedTable


def convert_to_segments(
    store: ArticleStore, months_per_job: int = MONTHS_PER_JOB
) -> set[Month]:
    """Convert the table to segments without changing its data, and return the months copied by this run.

    Cutover happens only after every month is verified to match, including digests. The old files remain
    for in-flight queries and may be expired afterwards. An already segmented table is not converted again.
    """
    if months_per_job < 1:
        raise JobRejectedError("bad_size", months_per_job)
    store.clean.open()
    store.recover()
    if isinstance(store.clean, SegmentedTable):
        return set()
    source_table = store.clean
    staging_table = store.converted.draft
    staging_table.register()
    staged_months = staging_table.months()
    pending_months = sorted(
        (source_table.months() - staged_months)
        | _find_mismatched_months(source_table, staging_table, staged_months),
        key=str,
    )
    for start in range(0, len(pending_months), months_per_job):
        job_months = set(pending_months[start : start + months_per_job])
        staging_table.fill(
            source_table.read().filter(month_partition_filter(job_months)), job_months
        )
    if mismatched_months := _find_mismatched_months(
        source_table, staging_table, set(pending_months)
    ):
        raise JobRejectedError("copy_differs", sorted(mismatched_months, key=str))
    store.use_converted()
    return set(pending_months)


def _find_mismatched_months(
    source_table: CleanTable, staging_table: CleanTable, months: set[Month]
) -> set[Month]:
    if not months:
        return set()
    source_df, staging_df = (
        table.read().filter(month_partition_filter(months))
        for table in (source_table, staging_table)
    )
    with temporary_settings(source_table.spark, SMALL_READ_BATCH_CONF):
        return collect_months(
            compare_months(source_df, staging_df, source_df.columns).filter(
                ~F.col("in_sync")
            )
        )
