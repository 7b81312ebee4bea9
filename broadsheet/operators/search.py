"""Archive search that mirrors the remote service: phrase and date filters, newest-first order and pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.arguments import (
    Day,
    JobRejectedError,
    check_date,
    validate_pagination,
    check_phrase,
)
from broadsheet.functions.text import TEXT_FIELDS, is_blank
from broadsheet.functions.times import start_of_day, utc_day
from broadsheet.operators.joins import join_null_safe
from broadsheet.operators.matching import (
    PhraseMatcher,
    lowercase_search_fields,
    contains_phrase,
)
from broadsheet.operators.ordering import (
    MAX_PUSHDOWN_LIMIT,
    top_n_per_group,
    page_number,
    with_positions,
)
from broadsheet.operators.selection import select_rows_between
from broadsheet.session import checkpoint

PAGE_SIZE = 100
SORT_KEYS = ("published_at", "relevance")

# Relevance is BM25F (Robertson, Zaragoza and Taylor, 2004) with the phrase as its only term.
FIELD_WEIGHTS = {"title": 3.0, "description": 1.5, "content": 1.0}
BM25_K1 = 1.2
BM25_B = 0.75


def filter_phrase(articles: DataFrame, phrase: str) -> DataFrame:
    """Keep articles whose title, description or content contains ``phrase`` (case-insensitive)."""
    return articles.filter(
        contains_phrase(F.lower(F.lit(check_phrase(phrase))), lowercase_search_fields())
    )


def filter_date_range(
    articles: DataFrame, start_date: Day | None = None, end_date: Day | None = None
) -> DataFrame:
    """Keep articles published within a UTC date range. Both bounds are inclusive and optional."""
    if start_date is not None:
        articles = articles.filter(
            F.col("published_at") >= start_of_day(check_date(start_date))
        )
    if end_date is not None:
        articles = articles.filter(
            F.col("published_at") < start_of_day(check_date(end_date), 1)
        )
    return articles


def search(
    articles: DataFrame,
    phrase: str,
    start_date: Day | None = None,
    end_date: Day | None = None,
) -> DataFrame:
    """Return articles in the date range that contain ``phrase``."""
    return filter_phrase(filter_date_range(articles, start_date, end_date), phrase)


def validate_sort_key(sort_by: str) -> str:
    """Return ``sort_by`` if it is a supported sort key, otherwise raise ``JobRejectedError``."""
    if sort_by not in SORT_KEYS:
        raise JobRejectedError("bad_sort_key", sort_by)
    return sort_by


def result_order(sort_by: str = "published_at") -> list[Column]:
    """Return a deterministic order for pagination: ``sort_by`` and ``published_at`` descending, then URL and ID."""
    descending_keys = map(F.desc_nulls_last, dict.fromkeys([sort_by, "published_at"]))
    return [*descending_keys, F.asc_nulls_last("url"), F.asc_nulls_last("article_id")]


def result_sort_key(sort_by: str = "published_at") -> Column:
    """Build a struct whose ascending order matches ``result_order``, so rows can be compared with a bound."""
    descending_keys = {sort_by: F.col(sort_by)} | {
        "published_at": F.unix_micros("published_at")
    }
    values = [
        *(-value for value in descending_keys.values()),
        F.col("url"),
        F.col("article_id"),
    ]
    fields = [part for value in values for part in (value.isNull(), value)]
    return F.struct(
        *(field.alias(f"field_{index}") for index, field in enumerate(fields))
    )


def sort_articles(articles: DataFrame, sort_by: str = "published_at") -> DataFrame:
    """Sort articles by ``result_order``."""
    return articles.orderBy(result_order(sort_by))


def paginate(
    articles: DataFrame, page_size: int = PAGE_SIZE, sort_by: str = "published_at"
) -> DataFrame:
    """Add each row's ``position`` in the result order and its ``result_page``."""
    validate_pagination(1, page_size)
    numbered_df = with_positions(articles, result_order(sort_by))
    return numbered_df.withColumn("result_page", page_number("position", page_size))


def take_page(
    articles: DataFrame,
    page: int = 1,
    page_size: int = PAGE_SIZE,
    group: tuple[str, ...] = (),
    sort_by: str = "published_at",
) -> DataFrame:
    """Return one page of results, overall or per ``group``, with each row's ``position``."""
    validate_pagination(page, page_size)
    return _take_page_ending_at(
        articles,
        F.lit(page * page_size),
        F.lit(page_size),
        page * page_size,
        group,
        sort_by,
    )


def _take_page_ending_at(
    df: DataFrame,
    end_position: Column,
    page_size: Column,
    max_position: int,
    group: Sequence[str],
    sort_by: str,
) -> DataFrame:
    """Return a page using a per-task top-N for shallow pages, or by selecting the page bounds for deep ones."""
    if max_position > MAX_PUSHDOWN_LIMIT:
        return select_rows_between(
            df,
            result_sort_key(sort_by),
            end_position - page_size + 1,
            end_position,
            group,
        )
    top_df = top_n_per_group(df, result_order(sort_by), max_position, group)
    return top_df.filter(
        F.col("position").between(end_position - page_size + 1, end_position)
    )


def filter_valid_searches(searches: DataFrame) -> DataFrame:
    """Keep saved searches with a non-blank phrase, lowercase it as ``needle`` and apply pagination defaults."""
    return searches.filter(~is_blank("phrase")).select(
        "search_id",
        F.lower("phrase").alias("needle"),
        "from_date",
        "to_date",
        F.coalesce("page_size", F.lit(PAGE_SIZE)).cast("long").alias("page_size"),
        F.coalesce("page", F.lit(1)).cast("long").alias("wanted_page"),
    )


def match_searches(
    articles: DataFrame, searches: DataFrame, matcher: PhraseMatcher | None = None
) -> DataFrame:
    """Join each article row to every valid search whose phrase and date range it matches.

    Articles with a null ``published_at`` match only searches without date bounds. Pass a ``matcher``
    built from the same searches to reuse it across calls.
    """
    phrase_matches = (matcher or PhraseMatcher(searches)).matches(articles)
    return phrase_matches.join(searches, "needle").filter(in_search_date_range())


def in_search_date_range() -> Column:
    """Check whether an article's UTC date falls within the date range of the joined search."""
    day = utc_day("published_at")
    start_date = F.col("from_date")
    end_date = F.col("to_date")
    return (start_date.isNull() | (day >= start_date)) & (
        end_date.isNull() | (day <= end_date)
    )


def prefilter_by_search_dates(articles: DataFrame, searches: DataFrame) -> DataFrame:
    """Filter to the date range covering all ``searches`` to enable file skipping.

    Each bound is applied only if every search specifies it.
    """
    start_date = F.when(F.every(F.isnotnull("from_date")), F.min("from_date"))
    end_date = F.when(F.every(F.isnotnull("to_date")), F.max("to_date"))
    return filter_date_range(articles, *searches.agg(start_date, end_date).first())


def run_searches(articles: DataFrame, searches: DataFrame) -> DataFrame:
    """Run all saved searches in a single pass over the archive, ranking the newest matches first.

    Returns each search's requested page, with ``total_results`` counted across all pages. Searches
    with a page or page size below 1 return no rows.
    """
    valid_searches = filter_paged_searches(searches)
    matches = match_searches(
        prefilter_by_search_dates(articles, valid_searches), valid_searches
    )
    pages = _take_requested_pages(matches, valid_searches, "published_at")
    return pages.select("search_id", "position", "article_id", "total_results")


def run_searches_by_relevance(articles: DataFrame, searches: DataFrame) -> DataFrame:
    """Run searches as in ``run_searches``, but rank by relevance ``score``, breaking ties by recency.

    Title matches have the highest weight, and fields longer than the archive average are penalized.
    Term frequency saturates, so scores lie between 0 and 1.
    """
    valid_searches = filter_paged_searches(searches)
    matches = match_searches(
        prefilter_by_search_dates(articles, valid_searches), valid_searches
    )
    scored_df = matches.withColumn("score", relevance_score(articles, F.col("needle")))
    pages = _take_requested_pages(scored_df, valid_searches, "score")
    return pages.select("search_id", "position", "article_id", "score", "total_results")


def relevance_score(archive: DataFrame, phrase: Column) -> Column:
    """Compute the BM25F score for the lowercased ``phrase``, using average field lengths from ``archive``.

    Averages are computed over deduplicated articles so that duplicates do not affect scores.
    """
    lengths = archive.select(
        "article_id", *(F.length(field).alias(field) for field in TEXT_FIELDS)
    ).distinct()
    avg_lengths = lengths.agg(
        *(F.avg(field).alias(field) for field in TEXT_FIELDS)
    ).first()
    weighted_frequency = sum(
        FIELD_WEIGHTS[field]
        * _normalized_term_frequency(field, phrase, avg_lengths[field] or 1.0)
        for field in TEXT_FIELDS
    )
    return F.round(1 - BM25_K1 / (weighted_frequency + BM25_K1), 6)


def _normalized_term_frequency(field: str, phrase: Column, avg_length: float) -> Column:
    text = F.lower(field)
    matched_bytes = F.octet_length(text) - F.octet_length(F.replace(text, phrase))
    length_norm = 1 - BM25_B + BM25_B * F.length(field) / avg_length
    return F.coalesce(matched_bytes / F.octet_length(phrase) / length_norm, F.lit(0.0))


def filter_paged_searches(searches: DataFrame) -> DataFrame:
    """Keep valid searches whose page and page size are both at least 1."""
    return filter_valid_searches(searches).filter(
        (F.col("wanted_page") > 0) & (F.col("page_size") > 0)
    )


def _take_requested_pages(
    matches: DataFrame, searches: DataFrame, sort_by: str
) -> DataFrame:
    columns = dict.fromkeys(["search_id", "article_id", "url", "published_at", sort_by])
    hits = checkpoint(matches.select(*columns).distinct())
    totals = hits.groupBy("search_id").agg(F.count("*").alias("total_results"))
    page_requests = searches.select("search_id", "page_size", "wanted_page").join(
        totals, "search_id"
    )
    page_size = F.col("page_size")
    end_position = F.col("wanted_page") * F.col("page_size")
    max_position = searches.agg(F.max(end_position)).first()[0] or 0
    return _take_page_ending_at(
        join_null_safe(hits, page_requests, ["search_id"]),
        end_position,
        page_size,
        max_position,
        ["search_id"],
        sort_by,
    )
