"""Jobs that apply reloads to stored data, with either a full rebuild or an incremental update."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators import batches
from broadsheet.plans.store import ArticleStore
from broadsheet.schemas import BATCH_KEY
from broadsheet.session import checkpoint
from broadsheet.sources.clean_table import Month


def load_reloads(store: ArticleStore, reloads: DataFrame) -> DataFrame:
    """Replace reloaded batches in the raw zone, skipping outdated reloads, and return the batch keys.

    The currently applied reload is reapplied, so a run interrupted before publishing can be retried.
    """
    candidates = store.applied_reloads.compare(batches.get_latest_reloads(reloads))
    reloads_to_apply = checkpoint(candidates.filter(~F.col("outdated")))
    store.load(batches.explode_reload_articles(reloads_to_apply), reloads_to_apply)
    store.applied_reloads.add(reloads_to_apply)
    return reloads_to_apply.select(*BATCH_KEY)


def apply_reloads(store: ArticleStore, reloads: DataFrame) -> None:
    """Replace the reloaded batches in the raw zone, then rebuild the whole clean table from it."""
    load_reloads(store, reloads)
    store.publish()


def apply_reloads_incrementally(store: ArticleStore, reloads: DataFrame) -> set[Month]:
    """Update the raw zone, stored report and clean table, rewriting only the affected partitions."""
    return store.publish_batches(load_reloads(store, reloads))
