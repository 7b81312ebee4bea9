"""Shared SQL fragments for the DuckDB reference queries.

The SQL favors simple, row-by-row logic over scalability so that it serves as an independent
check of the Spark jobs. Timestamps are compared as timezone-naive UTC.
"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def clean_text(text: str) -> str:
    """Return SQL that removes disallowed characters from a text expression."""
    return f"regexp_replace({text}, '[^ -;?A-Za-z]', '', 'g')"


def timeframe(start: str, end: str) -> str:
    """Return SQL that formats a time range as two hyphen-separated ISO 8601 timestamps."""
    iso_format = "'%Y-%m-%dT%H:%M:%SZ'"
    return f"strftime({start}, {iso_format}) || '-' || strftime({end}, {iso_format})"


def contains_phrase(phrase: str) -> str:
    """Return a SQL predicate for a case-insensitive phrase match in the title, description or content."""
    predicates = (
        f"contains(lower({field}), lower({phrase}))"
        for field in ("title", "description", "content")
    )
    return f"({' OR '.join(predicates)})"


def enriched(relation: str) -> str:
    """Return SQL that adds the derived columns, except digests, to a relation with flattened source columns."""
    return f"""(
        SELECT *, strftime(published_at, '%Y-%m-%d') AS date_col,
               strftime(published_at, '%Y') AS year, strftime(published_at, '%m') AS month,
               '{{' || author || '}} {{' || title || '}} {{' || date_col || '}}' AS custom_field,
               {clean_text("content")} AS article_clean
        FROM {relation})"""


ARCHIVE = enriched(f"""(
    SELECT * REPLACE ({to_utc("published_at")} AS published_at, {to_utc("fetched_at")} AS fetched_at),
           source.id AS source_id, source.name AS source_name
    FROM articles)""")

DATED_ARTICLES = f"(SELECT * FROM {ARCHIVE} WHERE published_at IS NOT NULL)"

CALLS = f"""(
    SELECT * REPLACE ({to_utc("fetched_at")} AS fetched_at),
           CASE WHEN code BETWEEN 200 AND 299 AND json_valid(body) THEN body END AS document,
           coalesce(json_type(document, '$.articles') = 'ARRAY', false) AS good,
           CASE WHEN good THEN json_array_length(document, '$.articles')::INT END AS article_count,
           CASE WHEN json_type(document, '$.totalResults') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.totalResults' AS BIGINT) END AS total_results
    FROM (SELECT DISTINCT * FROM responses))"""

SUCCESSFUL_CALLS = f"(SELECT * FROM {CALLS} WHERE good)"

LOADED_CALLS = f"""(
    SELECT * FROM {SUCCESSFUL_CALLS}
    QUALIFY row_number() OVER (
        PARTITION BY phrase, batch_date, page ORDER BY fetched_at DESC, response_id DESC) = 1)"""


def entries(responses: str) -> str:
    """Return SQL that explodes successful API responses into typed, enriched article rows."""
    return enriched(f"""(
        SELECT response_id, phrase, batch_date, page, position::INT AS position,
               entry ->> '$.title' AS title, entry ->> '$.author' AS author,
               entry ->> '$.source.id' AS source_id, entry ->> '$.source.name' AS source_name,
               entry ->> '$.description' AS description, entry ->> '$.content' AS content,
               entry ->> '$.url' AS url, entry ->> '$.urlToImage' AS url_to_image,
               entry ->> '$.publishedAt' AS published_text,
               CASE WHEN regexp_matches(published_text, '^\\d{{4}}-\\d\\d-\\d\\d[T ]\\d\\d:\\d\\d:\\d\\d')
                         AND published_text NOT LIKE '0000%'
                    THEN try_strptime(replace(left(published_text, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
               END AS published_at,
               published_text IS NOT NULL AND published_at IS NULL AS rejected
        FROM (SELECT *, unnest(json_extract(document, '$.articles[*]')) AS entry,
                     unnest(range(1, article_count + 1)) AS position
              FROM {responses}))""")


LATEST_RELOADS = """(
    SELECT * FROM reloads WHERE article_list IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY phrase, batch_date, page ORDER BY fetched_at DESC, reload_id DESC) = 1)"""


def reload_articles_sql(reloads: str) -> str:
    """Return SQL that explodes reloads into enriched article rows."""
    return enriched(f"""(
        SELECT reload_id, phrase, batch_date, page, {to_utc("fetched_at")} AS fetched_at, place,
               entry.title, entry.author, entry.description, entry.url, entry.content,
               entry.source.id AS source_id, {to_utc("entry.published_at")} AS published_at
        FROM (SELECT *, unnest(article_list) AS entry, generate_subscripts(article_list, 1) AS place
              FROM {reloads}))""")


ARCHIVE_WITH_RELOADS = f"""(
    SELECT * FROM {ARCHIVE} ANTI JOIN {LATEST_RELOADS} USING (phrase, batch_date, page)
    UNION ALL BY NAME SELECT * FROM {reload_articles_sql(LATEST_RELOADS)})"""


def source_ranking_sql(relation: str, group_keys: str = "") -> str:
    """Return SQL for daily source ranks and totals. Extra keys in ``group_keys`` need a trailing comma."""
    return f"""(
        SELECT {group_keys} date_col, source_id, coalesce(source_id, 'N/A') AS source,
               count(*) AS num_articles,
               rank() OVER (PARTITION BY {group_keys} date_col ORDER BY count(*) DESC)::INT AS rnk,
               sum(count(*)) OVER (PARTITION BY {group_keys} date_col)::BIGINT AS articles
        FROM {relation} WHERE published_at IS NOT NULL GROUP BY {group_keys} date_col, source_id)"""


def trailing_hour_counts_sql(relation: str, group_keys: str = "") -> str:
    """Return SQL that adds a same-day trailing one-hour count to each row with a publication timestamp."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY {group_keys} date_col ORDER BY published_at
                                 RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS hour_count
        FROM {relation} WHERE published_at IS NOT NULL)"""


def daily_peaks_sql(relation: str, group_keys: str = "") -> str:
    """Return SQL that selects each day's peak hour and its timeframe label."""
    return f"""(
        SELECT {group_keys} date_col, published_at AS peak_at, hour_count,
               {timeframe("published_at", "published_at + INTERVAL 1 HOUR")} AS timeframe
        FROM {trailing_hour_counts_sql(relation, group_keys)}
        QUALIFY row_number() OVER (
            PARTITION BY {group_keys} date_col ORDER BY hour_count DESC, published_at) = 1)"""


def report(relation: str, group_keys: str = "") -> str:
    """Return SQL that builds the daily report from a relation."""
    return f"""
        SELECT {group_keys} date_col, source, articles, timeframe
        FROM {source_ranking_sql(relation, group_keys)} JOIN {daily_peaks_sql(relation, group_keys)} USING ({group_keys} date_col)
        WHERE rnk = 1 ORDER BY {group_keys} date_col, source"""


REPORT_LINE = """to_json({date_col: date_col, source: source, articles: articles,
                          timeframe: timeframe})::VARCHAR"""


def running_digest_sql(group_col: str, separator: str) -> str:
    """Return a correlated subquery for the running digest per batch and group. Expects ``archive`` aliased as ``a``."""
    return f"""coalesce((
        SELECT string_agg(b.article_clean, chr(10) || '{separator}' || chr(10)
                          ORDER BY b.published_at NULLS FIRST, b.url NULLS FIRST, b.article_clean)
        FROM archive b
        WHERE b.phrase = a.phrase AND b.batch_date = a.batch_date AND b.page = a.page
          AND b.{group_col} IS NOT DISTINCT FROM a.{group_col}
          AND (b.published_at IS NULL OR b.published_at <= a.published_at)), '')"""


DAY_DIGEST = running_digest_sql("date_col", "~")
SOURCE_DIGEST = running_digest_sql("source_id", "===")

# Join each saved search ``s`` to every distinct matching article ``a``.
SEARCH_MATCHES = f"""
    saved_searches s JOIN (SELECT DISTINCT * FROM {ARCHIVE}) a
    ON trim(s.phrase, ' ') <> '' AND {contains_phrase("s.phrase")}
       AND (s.from_date IS NULL OR a.published_at::DATE >= s.from_date)
       AND (s.to_date IS NULL OR a.published_at::DATE <= s.to_date)"""

RESULT_ORDER = "published_at DESC NULLS LAST, url NULLS LAST, article_id"

ROWS_PER_MONTH = (
    f"SELECT year, month, count(*) AS row_count FROM {ARCHIVE} GROUP BY ALL"
)
