"""Parse logged search service responses into typed articles and rejected records with a reason.

A response is valid if its HTTP code is 2xx and its body is a single JSON object with an ``articles`` array.
The body's ``status`` field is returned but does not affect validity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from broadsheet.functions.evaluation import evaluate_once
from broadsheet.functions.identity import RESPONSE, entry_id
from broadsheet.functions.times import parse_published_at
from broadsheet.operators.ordering import get_latest_per_key
from broadsheet.schemas import (
    ARTICLE_JSON_SCHEMA,
    BATCH_SCHEMA,
    BATCH_KEY,
    DATE,
    ENVELOPE_JSON_SCHEMA,
    TEXT,
    build_schema,
)
from broadsheet.sources import files

RESPONSE_ORDER = ("fetched_at", "response_id")

# Message recorded for a request that returned an HTTP error code.
HTTP_ERROR_FORMAT = "Error: returned code is %d. body: %s"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def is_success(code_column: str = "code") -> Column:
    """Return whether the HTTP code is 2xx, or null if no response was received."""
    return F.col(code_column).between(200, 299)


def with_envelope(df: DataFrame, body: Column) -> DataFrame:
    """Parse ``body`` and add ``status``, ``total_results`` and ``entries`` (the articles as JSON strings).

    ``entries`` is null unless the body is exactly one object with an ``articles`` array.
    """
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the body in an array
    # with a sentinel as the second element, and accept the body only if the parser reaches the sentinel.
    # The sentinel holds the body's own MD5 digest, which the body cannot contain.
    body_digest = F.md5(body)
    wrapped_json = F.concat(
        F.lit('{"_values":['), body, F.lit(',{"status":"'), body_digest, F.lit('"}]}')
    )
    parsed_json = F.from_json(
        wrapped_json,
        build_schema(_values=ArrayType(ENVELOPE_JSON_SCHEMA), _corrupt=TEXT),
        STRICT_JSON_OPTIONS,
    )
    decoded_df = df.withColumn("_parsed", evaluate_once(parsed_json)).select(
        *df.columns, "_parsed.*"
    )
    envelope = F.get("_values", 0)
    sentinel = F.get("_values", 1)
    is_well_formed = (
        F.col("_corrupt").isNull()
        & (F.size("_values") == 2)
        & (sentinel["status"] == body_digest)
    )
    envelope_fields = F.struct(
        envelope["status"].alias("status"),
        _parse_integer_total(body, envelope["totalResults"]).alias("total_results"),
        F.when(is_well_formed, envelope["articles"]).alias("entries"),
    )
    return decoded_df.select(*df.columns, F.inline(F.array(envelope_fields)))


def _parse_integer_total(body: Column, total: Column) -> Column:
    """Return ``total`` as a long if it is a JSON integer that fits in 64 bits, otherwise null.

    7 and "7" are identical once read as strings, so the body is reparsed, but only if it may contain the quoted form.
    """
    may_be_quoted = body.contains(F.concat(F.lit('"'), total, F.lit('"')))
    json_type = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(body), "$.totalResults", "variant")
    )
    is_quoted = F.when(may_be_quoted, json_type.eqNullSafe("STRING")).otherwise(False)
    return F.when(total.rlike(r"\A-?[0-9]+\z") & ~is_quoted, total.try_cast("long"))


def decode(responses_df: DataFrame) -> DataFrame:
    """Add the envelope fields, ``article_count`` and a rejection ``reason`` (null for valid responses).

    Only 2xx bodies are parsed. Duplicate deliveries are not deduplicated.
    """
    reason = (
        F.when(F.col("code").isNull(), "no_answer")
        .when(~is_success(), "http_error")
        .when(F.col("entries").isNull(), "malformed")
    )
    decoded_df = with_envelope(responses_df, F.when(is_success(), F.col("body")))
    return decoded_df.withColumns(
        {"reason": reason, "article_count": F.array_size("entries")}
    )


def format_http_error() -> Column:
    """Format the code and full body of an HTTP error response; return null for other rows."""
    message = F.format_string(HTTP_ERROR_FORMAT, "code", F.coalesce("body", F.lit("")))
    return F.when(~is_success(), message)


def decode_valid_responses(responses_df: DataFrame) -> DataFrame:
    """Decode responses and return the valid ones without their bodies."""
    decoded_df = decode(responses_df.filter(is_success()))
    return decoded_df.filter(F.col("reason").isNull()).drop("body", "reason")


def get_latest_valid_responses(responses_df: DataFrame) -> DataFrame:
    """Return the latest valid response for each batch, ignoring any later failures."""
    valid_df = decode_valid_responses(responses_df).select(
        *BATCH_KEY, *RESPONSE_ORDER, "entries"
    )
    return get_latest_per_key(valid_df, BATCH_KEY, RESPONSE_ORDER)


def parse_deliveries(responses_df: DataFrame) -> DataFrame:
    """Run ``parse_entries`` on logged responses. ``delivery`` distinguishes duplicates once the result is materialized."""
    deliveries_df = responses_df.withColumn("delivery", F.monotonically_increasing_id())
    return parse_entries(drop_valid_bodies(decode(deliveries_df)))


def select_deliveries_to_load(
    parsed_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Select the latest valid response for each batch, plus one delivery of each invalid response.

    Only key columns are shuffled. ``extra_keys`` extends the batch key with additional columns.
    """
    invalid_response_id = F.when(
        F.col("reason").isNotNull(), F.col("response_id")
    ).alias("_bad_id")
    keys = [*extra_keys, *BATCH_KEY]
    deliveries_df = parsed_df.filter(F.coalesce("position", F.lit(1)) == 1)
    delivery_keys_df = deliveries_df.select(
        *keys, invalid_response_id, *RESPONSE_ORDER, "delivery", "reason"
    )
    return get_latest_per_key(
        delivery_keys_df, [*keys, "_bad_id"], [*RESPONSE_ORDER, "delivery"]
    ).drop("_bad_id")


def drop_valid_bodies(decoded_df: DataFrame) -> DataFrame:
    """Keep ``body`` only for rejected responses; the content of valid ones is already in ``entries``."""
    return decoded_df.withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    )


def explode_articles(decoded_df: DataFrame, *, outer: bool = False) -> DataFrame:
    """Explode ``entries`` into typed rows, each with a 1-based ``position`` and its JSON in ``entry``.

    ``rejected`` flags entries whose timestamp is present but invalid. A missing timestamp is left null.
    With ``outer``, a response with no entries yields one row with a null position.
    """
    passthrough_columns = [name for name in decoded_df.columns if name != "entries"]
    explode_fn = F.posexplode_outer if outer else F.posexplode
    entries_df = decoded_df.select(
        *passthrough_columns, explode_fn("entries").alias("_index", "entry")
    )
    parsed_df = entries_df.withColumn(
        "_fields", evaluate_once(F.from_json("entry", ARTICLE_JSON_SCHEMA))
    )
    flattened_df = parsed_df.select(*entries_df.columns, "_fields.*")
    timestamped_df = flattened_df.withColumn(
        "published_at", parse_published_at("publishedAt")
    )
    return timestamped_df.select(
        *passthrough_columns,
        (F.col("_index") + 1).alias("position"),
        "title",
        "source",
        "author",
        "description",
        "published_at",
        "url",
        F.col("urlToImage").alias("url_to_image"),
        "content",
        (F.col("publishedAt").isNotNull() & F.col("published_at").isNull()).alias(
            "rejected"
        ),
        "entry",
    )


def parse_entries(decoded_df: DataFrame) -> DataFrame:
    """Outer-explode ``decoded_df`` into articles, keeping the raw JSON only for rejected entries.

    The result contains everything a load writes. Parsing is expensive, so materialize the result before reusing it.
    """
    articles_df = explode_articles(decoded_df, outer=True)
    return articles_df.withColumn("entry", F.when(F.col("rejected"), F.col("entry")))


def get_accepted_articles(parsed_df: DataFrame) -> DataFrame:
    """Return the valid entries in ``parsed_df`` with ``article_id`` and ``fetch_id`` added."""
    accepted_df = parsed_df.filter(F.col("position").isNotNull() & ~F.col("rejected"))
    fetch_id = F.col("response_id")
    return accepted_df.withColumns(
        {
            "article_id": entry_id(RESPONSE, fetch_id, F.col("position")),
            "fetch_id": fetch_id,
        }
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return invalid responses (with their full body) and entries with an invalid timestamp (with their JSON)."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull() | F.col("rejected"))
    reason = F.coalesce("reason", F.lit("invalid_time")).alias("reason")
    raw_text = F.coalesce("entry", "body").alias("text")
    return rejected_df.select(
        "response_id", *BATCH_SCHEMA.names, "position", reason, raw_text
    )


def read_response_lines(
    spark: SparkSession, path: str, *, whole_files: bool = False
) -> DataFrame:
    """Read and decode saved response bodies, one per ``line``, from ``batch_date=<date>`` partitions.

    With ``whole_files``, each file is read as a single body, which may span multiple lines.
    """
    schema = build_schema(value=TEXT, batch_date=DATE)
    if files.exists(spark, path) and not files.list_partition_values(
        spark, path, "batch_date"
    ):
        lines_df = files.create_empty_df(spark, schema)
    else:
        lines_df = spark.read.schema(schema).text(path, wholetext=whole_files)
    return with_envelope(
        lines_df.select("batch_date", F.col("value").alias("line")), F.col("line")
    )
