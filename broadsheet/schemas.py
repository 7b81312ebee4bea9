"""Explicit schemas for all data the library reads or writes. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()
FLAG = BooleanType()


def build_schema(*schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate ``schemas`` and append ``fields`` as nullable columns."""
    extra_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([field for schema in schemas for field in schema] + extra_fields)


# A search is one phrase on one date; a batch is one page of its results and is always overwritten in full.
SEARCH_KEY = ("batch_date", "phrase")
BATCH_KEY = (*SEARCH_KEY, "page")
BATCH_SCHEMA = build_schema(phrase=TEXT, batch_date=DATE, page=INT)

# Extends the batch key in saved search tables, where requests for the same phrase and page are separate batches.
REQUEST_ID = "request_id"


def get_batch_key_columns(columns: list[str]) -> list[str]:
    """Return the batch key columns, including the request ID if it is in ``columns``."""
    return [*BATCH_KEY, REQUEST_ID] if REQUEST_ID in columns else list(BATCH_KEY)


SOURCE_SCHEMA = build_schema(id=TEXT, name=TEXT)
ARTICLE_SCHEMA = build_schema(
    title=TEXT,
    source=SOURCE_SCHEMA,
    author=TEXT,
    description=TEXT,
    published_at=TIME,
    url=TEXT,
    url_to_image=TEXT,
    content=TEXT,
)

# Maps article columns to search API field names where they differ.
API_FIELD_NAMES = {"published_at": "publishedAt", "url_to_image": "urlToImage"}

# Search API JSON schemas. The total is read as a string and array entries remain strings until
# exploded, so that a single type mismatch cannot corrupt the rest of a response.
ENVELOPE_JSON_SCHEMA = build_schema(
    status=TEXT, totalResults=TEXT, articles=ArrayType(TEXT)
)
ARTICLE_JSON_SCHEMA = build_schema(
    title=TEXT,
    source=SOURCE_SCHEMA,
    author=TEXT,
    description=TEXT,
    publishedAt=TEXT,
    url=TEXT,
    urlToImage=TEXT,
    content=TEXT,
)

# Lineage columns of a stored row.
LINEAGE_SCHEMA = build_schema(
    build_schema(article_id=LONG), BATCH_SCHEMA, fetched_at=TIME
)

# The response, reload or saved search that returned a row, and its 1-based position in the results.
# Both are null for rows that were copied from an archive.
ORIGIN_SCHEMA = build_schema(fetch_id=LONG, position=LONG)

# Input columns required by a load. The other stored columns are derived from these.
LOADED_ROW_SCHEMA = build_schema(LINEAGE_SCHEMA, ORIGIN_SCHEMA, ARTICLE_SCHEMA)

DIGEST_COLUMNS = ("articles_by_date", "articles_by_source")

RAW_ROW_SCHEMA = build_schema(
    LOADED_ROW_SCHEMA,
    date_col=TEXT,
    custom_field=TEXT,
    year=TEXT,
    month=TEXT,
    article_clean=TEXT,
    source_id=TEXT,
    source_name=TEXT,
    articles_by_date=TEXT,
    articles_by_source=TEXT,
)

# The published columns. ``id`` and ``name`` are absent from the data files: they read as null and
# are declared only for backward compatibility with existing SQL that selects them.
PUBLISHED_SCHEMA = build_schema(
    title=TEXT,
    id=TEXT,
    name=TEXT,
    author=TEXT,
    description=TEXT,
    published_at=TIME,
    url=TEXT,
    url_to_image=TEXT,
    content=TEXT,
    date_col=TEXT,
    custom_field=TEXT,
    article_clean=TEXT,
    source_id=TEXT,
    source_name=TEXT,
    articles_by_date=TEXT,
    articles_by_source=TEXT,
)
MONTH_SCHEMA = build_schema(year=TEXT, month=TEXT)
CLEAN_ROW_SCHEMA = build_schema(
    PUBLISHED_SCHEMA, LINEAGE_SCHEMA, ORIGIN_SCHEMA, MONTH_SCHEMA
)

# A rejected response, or a single rejected entry when ``position`` is set.
REJECT_SCHEMA = build_schema(
    build_schema(response_id=LONG), BATCH_SCHEMA, position=INT, reason=TEXT, text=TEXT
)

REPORT_SCHEMA = build_schema(date_col=TEXT, source=TEXT, articles=LONG, timeframe=TEXT)

# Pre-aggregated report input. Counts are per ``published_at`` or, where that is null, per day and source.
REPORT_COUNTS_SCHEMA = build_schema(
    date_col=TEXT, source_id=TEXT, published_at=TIME, num_articles=LONG
)

FEED_TABLE_SCHEMAS = {
    "articles": build_schema(LINEAGE_SCHEMA, ARTICLE_SCHEMA),
    "responses": build_schema(
        build_schema(response_id=LONG, run_id=LONG),
        BATCH_SCHEMA,
        fetched_at=TIME,
        page_size=INT,
        code=INT,
        body=TEXT,
    ),
    "reloads": build_schema(
        build_schema(reload_id=LONG),
        BATCH_SCHEMA,
        fetched_at=TIME,
        total_results=INT,
        article_list=ArrayType(ARTICLE_SCHEMA),
    ),
    "job_runs": build_schema(
        run_id=LONG,
        started_at=TIME,
        phrase=TEXT,
        run_date=TEXT,
        database_name=TEXT,
        table_name=TEXT,
        has_key=FLAG,
    ),
    "section_labels": build_schema(article_id=LONG, section=TEXT),
    "relevance_judgements": build_schema(
        judgement_id=LONG, search_id=LONG, article_id=LONG, grade=INT
    ),
    "publishers": build_schema(
        source_id=TEXT,
        name=TEXT,
        domain=TEXT,
        category=TEXT,
        language=TEXT,
        country=TEXT,
    ),
    "saved_searches": build_schema(
        search_id=LONG,
        phrase=TEXT,
        from_date=DATE,
        to_date=DATE,
        page_size=INT,
        page=INT,
    ),
}
