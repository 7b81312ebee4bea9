"""Column projection, renaming and schema comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField, StructType

from broadsheet.arguments import JobRejectedError


def project(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in the given order and apply ``renames``.

    Raises ``JobRejectedError`` for unknown columns, renames of unselected columns, an empty
    selection, and output names that are empty or duplicated (case-insensitive).
    """
    renames = renames or {}
    if unknown_columns := sorted(
        (set(columns) - set(df.columns)) | (set(renames) - set(columns))
    ):
        raise JobRejectedError("unknown_column", unknown_columns)
    output_names = [renames.get(column, column) for column in columns]
    if (
        not output_names
        or not all(output_names)
        or len({name.lower() for name in output_names}) < len(output_names)
    ):
        raise JobRejectedError("bad_column_names", output_names)
    return df.select(*columns).toDF(*output_names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, filling missing columns with nulls."""
    input_columns = {name.lower() for name in df.columns}
    return df.select(
        *(
            (
                F.col(f.name)
                if f.name.lower() in input_columns
                else F.lit(None).cast(f.dataType)
            ).alias(f.name)
            for f in schema
        )
    )


def find_new_columns(
    stored_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Return the fields of ``incoming_schema`` missing from ``stored_schema``, matching names case-insensitively.

    Raises ``JobRejectedError`` if a column's type has changed. ``NullType`` columns are compatible
    with any stored type and are never reported as new.
    """
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored_schema
    }
    typed_fields = [
        field for field in incoming_schema.toNullable() if field.dataType != NullType()
    ]
    for field in typed_fields:
        incoming_type = field.dataType.simpleString()
        if stored_types.get(field.name.lower(), incoming_type) != incoming_type:
            raise JobRejectedError(
                "changed_type",
                f"{field.name} is stored as {stored_types[field.name.lower()]}, not as {incoming_type}",
            )
    return StructType(
        [
            StructField(f.name.lower(), f.dataType)
            for f in typed_fields
            if f.name.lower() not in stored_types
        ]
    )
