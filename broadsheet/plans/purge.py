"""Delete a publisher's rows from a stored table and remove its text from other articles' running digests."""

import logging
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.operators.batches import get_batch_keys, exclude_batches
from broadsheet.plans.lookups import LookupCopy
from broadsheet.plans.store import ArticleStore
from broadsheet.schemas import DIGEST_COLUMNS
from broadsheet.sources import files
from broadsheet.sources.clean_table import Month, collect_months
from broadsheet.sources.raw_zone import RawZone

# These zones do not identify each row's source, so a purge skips them.
UNLABELLED_ZONES = ("rejected", "exports", "search_index")

_log = logging.getLogger(__name__)


def purge_source(store: ArticleStore, source_id: str) -> set[Month]:
    """Delete all rows that exactly match ``source_id`` and return the rewritten months of the clean table.

    Affected batches are re-enriched without those rows; other raw zone partitions are untouched.
    An article's text appears only in digests for its own day or source, so only months containing
    purged rows change in the clean table. The archive, compact digests and lookup copy are also
    purged. Affected batches are dropped from previous month versions and from backups left by
    interrupted runs. The raw zone is purged first, so a rebuild cannot restore deleted rows and an
    interrupted purge is safe to retry. Paths that cannot be purged are logged.
    """
    store.recover()
    # Ignore the archive cutoff so that any remaining partitions for archived dates are purged too.
    raw = replace(store.raw, since=None)
    is_purged = F.col("source_id").eqNullSafe(source_id)
    batch_keys = get_batch_keys(raw.read().filter(is_purged))
    if not batch_keys.isEmpty():
        remaining = (
            raw.read_batches(batch_keys).filter(~is_purged).drop(*DIGEST_COLUMNS)
        )
        raw.replace_batches(
            store.enriched(remaining, raw.directory_of(batch_keys)),
            batch_keys,
            from_here=True,
        )
    _purge_copies(raw, is_purged)
    if store.archive.zone.exists():
        _purge_archive(store, source_id)
    months = collect_months(store.clean.read().filter(is_purged))
    if months:
        store.publish_months(months, in_place=True)
    store.clean.forget(is_purged)
    _purge_derived(store, is_purged)
    for path in list_unpurged_paths(store):
        _log.warning(
            "%s was not purged, and may still hold texts of %s", path, source_id
        )
    return months


def list_unpurged_paths(store: ArticleStore) -> list[str]:
    """List the paths a purge skips: unlabelled zones, the inactive layout and orphaned staging directories."""
    skipped_paths = [*map(store.folder, UNLABELLED_ZONES), *store.idle_roots()]
    non_empty_paths = [
        path for path in skipped_paths if files.has_data_files(store.spark, path)
    ]
    tables = (store.clean, store.raw, store.archive.zone, store.compact_digests.zone)
    output_roots = [
        LookupCopy(store).path,
        *(path for table in tables for path in table.roots()),
    ]
    return non_empty_paths + [
        path
        for root in output_roots
        for path in files.list_orphaned_staging_dirs(store.spark, root)
    ]


def _purge_derived(store: ArticleStore, is_purged: Column) -> None:
    digest_zone = store.compact_digests.zone
    lookup_copy = LookupCopy(store)
    if digest_zone.exists():
        digest_zone.recover()
        store.store_digests(get_batch_keys(digest_zone.read().filter(is_purged)))
        _purge_copies(digest_zone, is_purged)
    if lookup_copy.exists() and (
        months := collect_months(lookup_copy.read().filter(is_purged))
    ):
        lookup_copy.write(months=months)


def _purge_copies(zone: RawZone, is_purged: Column) -> None:
    for name, backup_df in zone.copies.left_behind().items():
        batch_keys = get_batch_keys(backup_df.filter(is_purged))
        if not batch_keys.isEmpty():
            zone.copies.revise(name, exclude_batches(backup_df, batch_keys))


def _purge_archive(store: ArticleStore, source_id: str) -> None:
    archive = store.archive
    is_purged = F.col("source.id").eqNullSafe(source_id)
    batch_keys = get_batch_keys(archive.zone.read().filter(is_purged))
    archive.replace_batches(
        archive.zone.read_batches(batch_keys).filter(~is_purged),
        batch_keys,
        from_here=True,
    )
    _purge_copies(archive.zone, is_purged)
    # If an earlier purge was interrupted before summarising, the source remains only in the counts.
    if stale_dates := archive.dates_with(source_id):
        archive.summarise(stale_dates)
    if store.report.exists():
        store.store_report()
