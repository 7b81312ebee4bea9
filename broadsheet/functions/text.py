"""Column expressions for cleaning, formatting and parsing article text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning keeps U+0020 to U+003B (space, digits and most punctuation), "?" and ASCII letters.
ALLOWED_CHARACTERS = " !\"#$%&'()*+,-./0123456789:;?" + string.ascii_letters

# Java's regex engine compiles individually listed characters to a table lookup. Ranges become a
# chain of predicates, which is slower, especially when many tasks share a JVM.
DISALLOWED_CHARACTERS_PATTERN = f"[^{re.escape(ALLOWED_CHARACTERS)}]+"

# Shown in reports for articles whose publisher has no ID.
MISSING_SOURCE_LABEL = "N/A"

# The API appends this marker to truncated text; the number is the count of omitted characters.
TRUNCATION_MARKER_PATTERN = r"… \[\+([0-9]{1,9}) chars\]\z"

TEXT_FIELDS = ("title", "description", "content")


def clean_text(
    text: Column | str, unwanted: str = DISALLOWED_CHARACTERS_PATTERN
) -> Column:
    """Remove characters matching the ``unwanted`` pattern. Nulls are preserved."""
    return F.regexp_replace(text, unwanted, "")


def braced_label(*cols: Column | str) -> Column:
    """Format ``cols`` as ``{a} {b} {c}`` with literal braces. Return null if any input is null."""
    parts = [part for col in cols for part in (F.lit("} {"), col)]
    return F.concat(F.lit("{"), *parts[1:], F.lit("}"))


def source_label(source_id: Column | str) -> Column:
    """Replace a null source ID with N/A for reports. Apply after grouping so a literal N/A ID stays distinct."""
    return F.coalesce(source_id, F.lit(MISSING_SOURCE_LABEL))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def fold(text: Column | str) -> Column:
    """Normalize ``text`` for comparison by trimming spaces and lowercasing."""
    return F.lower(F.trim(text))


def fingerprint(*cols: Column | str) -> Column:
    """Hash the full values with SHA-256 to avoid shuffling long strings. Null is distinct from empty."""
    if len(cols) == 1:
        return F.unhex(F.sha2(cols[0], 256))
    byte_lengths = [
        F.coalesce(F.octet_length(col), F.lit(-1)).cast("string") for col in cols
    ]
    return F.unhex(F.sha2(F.concat_ws(":", *byte_lengths, *cols), 256))


def extract_words(text: Column | str, letter_pattern: str = r"\p{L}") -> Column:
    """Tokenize ``text`` into maximal runs of ``letter_pattern``, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(f"{letter_pattern}+"), 0)


def extract_article_words() -> Column:
    """Tokenize an article's title, description and content into lowercase words."""
    return extract_words(F.lower(F.concat_ws(" ", *TEXT_FIELDS)))


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host: the text after the first ``://`` up to a port, path, query or fragment."""
    return F.nullif(F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1)), F.lit(""))


def characters_left_out(content: Column | str) -> Column:
    """Return the omitted character count from the truncation marker, or null if there is no marker."""
    return F.get(
        F.regexp_extract_all(content, F.lit(TRUNCATION_MARKER_PATTERN), 1), 0
    ).cast("long")


def strip_truncation_marker(content: Column | str) -> Column:
    """Remove the trailing truncation marker from ``content``."""
    return F.regexp_replace(content, TRUNCATION_MARKER_PATTERN, "")


def byline_names(author: Column | str) -> Column:
    """Split a comma-separated byline into normalized names, dropping URLs and empty entries."""
    names = F.transform(F.split(author, ","), fold)
    return F.filter(names, lambda name: (name != "") & ~name.rlike(r"\Ahttps?://"))
