"""URL query strings for search API requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# API parameters: phrase, start and end date, sort key, page size and page number.
REQUEST_FORMAT = "q=%s&from=%s&to=%s&sortBy=publishedAt&pageSize=%d&page=%d"

# Replacements that convert form encoding to RFC 3986 percent-encoding.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%7E": "~"}


def percent_encode(text: Column | str) -> Column:
    """Percent-encode ``text`` for use in a URL."""
    encoded = F.url_encode(text)
    for form_encoded, percent_encoded in _FORM_TO_PERCENT.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(percent_encoded))
    return encoded


def build_request_query(
    phrase_col: str, date_col: str, page_size_col: str, page_col: str
) -> Column:
    """Build the query string for one page of articles matching a phrase on one date, newest first.

    The API key is not included; the client sending the request must add it.
    """
    date_str = F.col(date_col).cast("string")
    return F.format_string(
        REQUEST_FORMAT,
        percent_encode(phrase_col),
        date_str,
        date_str,
        page_size_col,
        page_col,
    )
