"""Schema evolution: load articles with columns that the target table does not have yet."""

from pyspark.sql import DataFrame

from broadsheet.arguments import JobRejectedError, check_name
from broadsheet.operators.projection import find_new_columns
from broadsheet.plans.store import ArticleStore
from broadsheet.sources.buckets import PARTITION_KEYS
from broadsheet.sources.segmented_table import SegmentedTable

# These names are used for partition directories, so data columns cannot use them.
RESERVED_NAMES = (*PARTITION_KEYS, *SegmentedTable.KEYS)


def load_with_new_columns(store: ArticleStore, articles: DataFrame) -> list[str]:
    """Load and publish ``articles`` with all their columns, and return the columns added to the table.

    Columns are matched by name, ignoring order and case. The table keeps its name, location and files;
    existing rows read as null in the new columns. The raw zone also stores them, so they survive a rebuild.
    A type mismatch with the stored schema is rejected before anything is written.
    """
    for field in find_new_columns(store.raw.schema, articles.schema):
        if check_name(field.name) in RESERVED_NAMES or field.name.startswith("_"):
            raise JobRejectedError("reserved_name", field.name)
    store.check_raw_zone()
    added_cols = store.clean.add_columns(articles.drop("source").schema)
    store.load(articles)
    store.publish_batches(articles)
    return added_cols
