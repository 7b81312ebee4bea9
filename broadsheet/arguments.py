"""Validation of arguments used in paths and SQL. It runs before anything is written."""

import re
from datetime import date

NAME_PATTERN = "[A-Za-z0-9_]+"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

Day = date | str


class JobRejectedError(ValueError):
    """Raised when a job cannot run as requested. ``reason`` is an error code for logs and monitoring."""

    def __init__(self, reason: str, detail: object):
        super().__init__(f"{reason}: {detail!r}")
        self.reason = reason


def check_name(name: str) -> str:
    """Validate a database or table name and lowercase it to match the catalog."""
    if not isinstance(name, str) or not re.fullmatch(NAME_PATTERN, name):
        raise JobRejectedError("bad_name", name)
    return name.lower()


def check_phrase(phrase: str) -> str:
    """Validate and return a search phrase, which must not be empty or all spaces."""
    if not isinstance(phrase, str) or not phrase.strip(" "):
        raise JobRejectedError("bad_phrase", phrase)
    return phrase


def check_date(day: Day) -> date:
    """Validate a date object or strict ``yyyy-MM-dd`` string and return it as a date."""
    date_str = day.isoformat() if isinstance(day, date) else day
    if not isinstance(date_str, str) or not re.fullmatch(DATE_PATTERN, date_str):
        raise JobRejectedError("bad_date", day)
    try:
        return date.fromisoformat(date_str)
    except ValueError:
        raise JobRejectedError("bad_date", day) from None


def validate_pagination(page: int, page_size: int) -> None:
    """Validate that the page number and page size are both at least 1."""
    if page < 1 or page_size < 1:
        raise JobRejectedError("bad_page", (page, page_size))
