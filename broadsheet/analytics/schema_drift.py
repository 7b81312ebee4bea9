"""Schema drift detection: profile every API response field to find those the fixed schema silently drops.

Paths use ``$`` for the root, ``.key`` for an object member and ``[]`` for an array element.
Bodies are parsed as variants and flattened level by level within one stage, so they are never shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from broadsheet.functions.evaluation import evaluate_once
from broadsheet.functions.times import utc_day
from broadsheet.schemas import ARTICLE_JSON_SCHEMA, ENVELOPE_JSON_SCHEMA
from broadsheet.session import scratch_space, materialize_to_parquet, temporary_settings
from broadsheet.sources.responses import is_success

ROOT_PATH = "$"

# Nesting levels flattened per pass. This exceeds the depth of the API's responses; deeper values need another pass.
LEVELS_PER_PASS = 7

# Keep the last value of a duplicate key. Without this setting, Spark treats the body as malformed.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def list_schema_paths(data_type: DataType, path: str = ROOT_PATH) -> list[str]:
    """List the JSON paths declared by a schema."""
    if isinstance(data_type, StructType):
        return [
            path,
            *(
                subpath
                for field in data_type
                for subpath in list_schema_paths(field.dataType, f"{path}.{field.name}")
            ),
        ]
    return (
        [path, *list_schema_paths(data_type.elementType, f"{path}[]")]
        if isinstance(data_type, ArrayType)
        else [path]
    )


DECLARED_PATHS = sorted(
    {
        *list_schema_paths(ENVELOPE_JSON_SCHEMA),
        *list_schema_paths(ARTICLE_JSON_SCHEMA, f"{ROOT_PATH}.articles[]"),
    }
)


def profile_json_fields(
    calls: DataFrame, levels_per_pass: int = LEVELS_PER_PASS
) -> DataFrame:
    """Return one row per ``path`` and ``json_type`` in 2xx responses whose body is a single JSON object.

    Each row has the occurrence and response counts, the first and last UTC day seen, and whether
    the path is ``declared`` in the schema. Duplicate responses are counted once.
    """
    spark, passes = calls.sparkSession, []
    with temporary_settings(spark, ALLOW_DUPLICATE_KEYS_CONF), scratch_space(
        spark
    ) as materialize:
        unvisited = _parse_response_bodies(calls)
        while True:
            passes.append(
                materialize(
                    _aggregate_node_counts(
                        reduce(
                            lambda nodes, _: _expand_nodes(nodes),
                            range(levels_per_pass),
                            unvisited,
                        )
                    )
                )
            )
            remaining = passes[-1].filter(F.isnull("json_type"))
            if remaining.isEmpty():
                break
            unvisited = remaining.withColumn("value", F.parse_json("value"))
        visited = reduce(lambda acc, df: acc.union(df), passes).dropna(
            subset="json_type"
        )
        deduplicated = visited.groupBy("response_id", "day", "path", "json_type").agg(
            F.max("times").alias("times")
        )
        field_stats = deduplicated.groupBy("path", "json_type").agg(
            F.sum("times").alias("occurrences"),
            F.count("*").alias("responses"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        return materialize_to_parquet(
            field_stats.withColumn("declared", F.col("path").isin(DECLARED_PATHS))
        )


def _parse_response_bodies(calls: DataFrame) -> DataFrame:
    """Parse each single-object body into a root node. ``delivery`` distinguishes duplicates of a response."""
    # As in decoding, a body is complete only if the parser reaches the sentinel appended after it.
    sentinel = F.md5("body")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(',"'), sentinel, F.lit('"]'))
    )
    parsed = calls.filter(is_success() & F.col("body").rlike(r"\A\s*\{")).withColumn(
        "_parsed", evaluate_once(wrapped)
    )
    return parsed.filter(
        F.try_variant_get("_parsed", "$[1]", "string") == sentinel
    ).select(
        "response_id",
        F.monotonically_increasing_id().alias("delivery"),
        utc_day("fetched_at").alias("day"),
        F.lit(1).cast("long").alias("times"),
        F.inline(
            F.array(
                _make_node(
                    F.lit(ROOT_PATH), value=F.variant_get("_parsed", "$[0]", "variant")
                )
            )
        ),
    )


def _make_node(
    path: Column, json_type: Column | None = None, value: Column | None = None
) -> Column:
    """Build a node struct. Visited nodes have a ``json_type``; unvisited nodes have a ``value``."""
    type_col = F.lit(json_type).cast("string")
    value_col = F.lit(value).cast("variant")
    return F.struct(
        path.alias("path"), type_col.alias("json_type"), value_col.alias("value")
    )


def _expand_nodes(nodes: DataFrame) -> DataFrame:
    """Resolve the JSON type of each unvisited node and add its children as new rows."""
    path = F.col("path")
    members = F.col("_members")
    elements = F.col("_elements")
    with_children = nodes.withColumns(
        {
            "_members": F.try_variant_get("value", ROOT_PATH, "map<string, variant>"),
            "_elements": F.try_variant_get("value", ROOT_PATH, "array<variant>"),
        }
    )
    scalar_types = F.create_map(
        *map(F.lit, ["STRING", "string", "BOOLEAN", "boolean", "VOID", "null"])
    )
    json_type = F.coalesce(
        "json_type",
        F.when(members.isNotNull(), "object").when(elements.isNotNull(), "array"),
        scalar_types[F.schema_of_variant("value")],
        F.lit("number"),
    )

    def make_member_node(entry: Column) -> Column:
        escaped_key = reduce(
            lambda text, char: F.replace(text, F.lit(char), F.lit("\\" + char)),
            "\\.[",
            entry["key"],
        )
        return _make_node(F.concat(path, F.lit("."), escaped_key), value=entry["value"])

    children = F.coalesce(
        F.transform(F.map_entries(members), make_member_node),
        F.transform(
            elements,
            lambda element: _make_node(F.concat(path, F.lit("[]")), value=element),
        ),
        F.array(),
    )
    expanded_nodes = F.concat(F.array(_make_node(path, json_type)), children)
    return with_children.select(
        "response_id", "delivery", "day", "times", F.inline(expanded_nodes)
    )


def _aggregate_node_counts(nodes: DataFrame) -> DataFrame:
    keys = [
        "response_id",
        "delivery",
        "day",
        "path",
        "json_type",
        F.to_json("value").alias("value"),
    ]
    return nodes.groupBy(keys).agg(F.sum("times").alias("times"))
