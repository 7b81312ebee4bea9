"""Export the published table as JSON lines for external consumers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.arguments import check_name
from broadsheet.operators.projection import project
from broadsheet.plans.store import ArticleStore
from broadsheet.sources import files

# Include null fields and write timestamps with microsecond precision.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_table(
    store: ArticleStore,
    delivery: str,
    columns: Sequence[str],
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the selected ``columns`` to ``exports/<table>/delivery=<delivery>``, without a shuffle.

    Overwrites any existing delivery with the same name. Returns the rows read back from the files.
    """
    delivery = check_name(delivery)
    export_df = project(store.clean.open(), columns, renames)
    json_lines = export_df.select(F.to_json(F.struct("*"), JSON_OPTIONS).alias("value"))
    written_df = files.overwrite_text_partition(
        json_lines, store.folder("exports"), "delivery", delivery
    )
    return written_df.select(
        F.inline(F.array(F.from_json("value", export_df.schema, JSON_OPTIONS)))
    )
