"""Queries that search the archive and paginate the results."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import search
from broadsheet.queries import shared_sql as sql
from broadsheet.schemas import SEARCH_KEY
from broadsheet.sources.tables import read_articles, read_table

RESULT_COLUMNS = ["article_id", "published_at", "source_id", "title", "url"]
PHRASE = "Zorvanex"
FIRST_DAY = "2024-01-15"
LAST_DAY = "2024-02-15"

_RESULTS = f"SELECT {', '.join(RESULT_COLUMNS)} FROM {sql.ARCHIVE}"
_MENTIONS_PHRASE = sql.contains_phrase(f"'{PHRASE}'")
_IN_DATE_RANGE = f"date_col BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'"


def search_articles(
    spark: SparkSession,
    data_dir: str,
    phrase: str = PHRASE,
    first_day: str | None = FIRST_DAY,
    last_day: str | None = LAST_DAY,
) -> DataFrame:
    """Return articles that contain a phrase within a date range. Either bound may be None."""
    matches = search.search(read_articles(spark, data_dir), phrase, first_day, last_day)
    return matches.select(RESULT_COLUMNS)


SEARCH_ARTICLES_SQL = f"{_RESULTS} WHERE {_IN_DATE_RANGE} AND {_MENTIONS_PHRASE}"


def filter_phrase(
    spark: SparkSession, data_dir: str, phrase: str = PHRASE
) -> DataFrame:
    """Return articles that contain a phrase, regardless of publication date."""
    return search.filter_phrase(read_articles(spark, data_dir), phrase).select(
        RESULT_COLUMNS
    )


FILTER_PHRASE_SQL = f"{_RESULTS} WHERE {_MENTIONS_PHRASE}"


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = FIRST_DAY,
    last_day: str | None = LAST_DAY,
) -> DataFrame:
    """Return articles published within an inclusive date range."""
    matches = search.filter_date_range(
        read_articles(spark, data_dir), first_day, last_day
    )
    return matches.select(RESULT_COLUMNS)


FILTER_DATE_RANGE_SQL = f"{_RESULTS} WHERE {_IN_DATE_RANGE}"


def sort_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full archive by publication timestamp, newest first."""
    return search.sort_articles(read_articles(spark, data_dir).select(RESULT_COLUMNS))


SORT_ARTICLES_SQL = f"{_RESULTS} ORDER BY {sql.RESULT_ORDER}"


def paginate(
    spark: SparkSession, data_dir: str, page: int = 1, page_size: int = 100
) -> DataFrame:
    """Return the requested page for each phrase and batch date, matching the API's pagination."""
    articles = read_articles(spark, data_dir).select(
        *SEARCH_KEY, "article_id", "published_at", "url"
    )
    pages = search.take_page(articles, page, page_size, group=SEARCH_KEY)
    return pages.select("phrase", "batch_date", "position", "article_id")


PAGINATE_SQL = f"""
    SELECT phrase, batch_date,
           row_number() OVER (PARTITION BY phrase, batch_date ORDER BY {sql.RESULT_ORDER}) AS position,
           article_id
    FROM articles QUALIFY position <= 100"""


def select_deep_page(
    spark: SparkSession, data_dir: str, page: int = 25, page_size: int = 100
) -> DataFrame:
    """Return a page at a large offset in the archive, newest first. Only rows near that page are sorted."""
    articles = read_articles(spark, data_dir).select(RESULT_COLUMNS)
    return search.take_page(articles, page, page_size)


SELECT_DEEP_PAGE_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY {sql.RESULT_ORDER}) AS position FROM ({_RESULTS})
    QUALIFY position BETWEEN 2401 AND 2500"""


def paginate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a position and page number to every article in the archive, newest first."""
    articles = (
        read_articles(spark, data_dir)
        .select("article_id", "published_at", "url")
        .distinct()
    )
    return search.paginate(articles).drop("url")


PAGINATE_ARTICLES_SQL = f"""
    SELECT article_id, published_at, row_number() OVER (ORDER BY {sql.RESULT_ORDER}) AS position,
           (position + 99) // 100 AS result_page
    FROM (SELECT DISTINCT article_id, published_at, url FROM {sql.ARCHIVE})"""


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of each saved search, newest matches first."""
    searches = read_table(spark, data_dir, "saved_searches")
    return search.run_searches(read_articles(spark, data_dir), searches)


def _requested_pages_sql(order_by: str, score: str = "") -> str:
    return f"""
        SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY {order_by}) AS position,
               article_id, {score} count(*) OVER (PARTITION BY search_id) AS total_results
        FROM {sql.SEARCH_MATCHES}
        WHERE coalesce(s.page, 1) > 0 AND coalesce(s.page_size, 100) > 0
        QUALIFY (position - 1) // coalesce(s.page_size, 100) + 1 = coalesce(s.page, 1)"""


RUN_SAVED_SEARCHES_SQL = _requested_pages_sql(sql.RESULT_ORDER)


def search_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of each saved search with relevance scores, highest first."""
    searches = read_table(spark, data_dir, "saved_searches")
    return search.run_searches_by_relevance(read_articles(spark, data_dir), searches)


_WEIGHTED_MENTIONS = " + ".join(
    f"""{weight}::DOUBLE * coalesce((len(string_split(lower({field}), lower(s.phrase))) - 1)
        / (0.25 + 0.75 * length({field}) / (
            SELECT nullif(avg(length({field})), 0) FROM (SELECT DISTINCT article_id, {field} FROM articles))), 0)"""
    for field, weight in search.FIELD_WEIGHTS.items()
)

SEARCH_BY_RELEVANCE_SQL = _requested_pages_sql(
    f"round(1 - 1.2 / ({_WEIGHTED_MENTIONS} + 1.2), 6) DESC, {sql.RESULT_ORDER}",
    f"round(1 - 1.2 / ({_WEIGHTED_MENTIONS} + 1.2), 6) AS score,",
)
