from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from broadsheet.arguments import JobRejectedError, check_date, check_name, check_phrase
from broadsheet.functions import text, times
from tests.compare import collect_rows
from tests.feed import at, make_df, to_utc


def evaluate(spark, column_fn, cases: dict, data_type: str = "string") -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    return dict(
        zip(
            cases,
            (row[0] for row in collect_rows(df.select(column_fn(F.col("value"))))),
        )
    )


def test_clean_text_removes_disallowed_characters_without_adding_spaces(spark):
    cases = {
        "a<b>=c": "abc",
        "café\r\nok": "cafok",
        "5% & up [+9]": "5% & up +9",
        "\"#$%&'*+/?;": "\"#$%&'*+/?;",
        "@_~\\^`{|}\t😀": "",
        None: None,
    }
    assert evaluate(spark, text.clean_text, cases) == cases


def test_clean_text_keeps_exactly_the_allowed_code_points(spark):
    input_chars = "".join(map(chr, [*range(0x300), 0x2026, 0x1F600]))
    allowed_chars = "".join(
        c
        for c in input_chars
        if " " <= c <= ";" or c == "?" or (c.isascii() and c.isalpha())
    )
    assert evaluate(spark, text.clean_text, {input_chars: None}) == {
        input_chars: allowed_chars
    }


def test_parse_published_at_drops_fraction_and_offset_and_returns_null_if_invalid(
    spark,
):
    cases = {
        "2021-06-28T09:30:00.987Z": at("2021-06-28 09:30"),
        "2021-06-28T10:00:00+02:00": at("2021-06-28 10:00"),
        "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
        # This time falls in a daylight saving gap in the session time zone.
        "2024-03-10T02:30:00": at("2024-03-10 02:30"),
        "2023-02-29T00:00:00Z": None,
        "2024-01-01T24:00:00Z": None,
        "2024-01-01T23:59:60Z": None,
        "2024-01-01T10:00Z": None,
        " 2024-01-01T10:00:00Z": None,
        "2024-01-01t10:00:00Z": None,
        "2021-06-28": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, times.parse_published_at, cases) == cases


def test_iso_time_formats_in_utc_including_before_epoch(spark):
    cases = {
        to_utc("2024-03-10 02:30:05.9"): "2024-03-10T02:30:05Z",
        to_utc("1969-12-31 23:59:59.5"): "1969-12-31T23:59:59Z",
        None: None,
    }
    assert evaluate(spark, times.iso_time, cases, "timestamp") == cases


def test_seconds_between_floors_negative_intervals(spark):
    cases = {
        to_utc("1970-01-01 00:00:01.9"): 1,
        to_utc("1969-12-31 23:59:59.9"): -1,
        to_utc("1970-01-01"): 0,
    }
    epoch = times.start_of_day(date(1970, 1, 1))
    assert (
        evaluate(spark, lambda t: times.seconds_between(epoch, t), cases, "timestamp")
        == cases
    )


def test_url_host_extracts_host_after_first_scheme(spark):
    cases = {
        "https://A.Example:8080/x": "a.example",
        "http://a.example?next=http://b.example": "a.example",
        "://a.example#top": "a.example",
        "file:///http://b.example": None,
        "a.example/x": None,
        None: None,
    }
    assert evaluate(spark, text.url_host, cases) == cases


def test_truncation_marker_matches_only_at_end_of_text(spark):
    cases = {
        "ab… [+12 chars]": 12,
        "ab… [+12 chars]\n": None,
        "… [+1234567890 chars]": None,
    }
    assert evaluate(spark, text.characters_left_out, cases) == cases


def test_byline_names_drops_urls_and_empty_tokens(spark):
    cases = {" ANN ,bo,, HTTPS://a.example/ann": ["ann", "bo"], "": []}
    assert evaluate(spark, text.byline_names, cases) == cases


def test_fingerprint_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","', ""),
    ]
    pairs += [("a:b", "c"), ("a", "b:c"), (None, None), ("", ""), ("1:a", None)]
    fingerprints_df = make_df(spark, "a string, b string", pairs).select(
        text.fingerprint("a", "b")
    )
    assert fingerprints_df.distinct().count() == len(pairs)


@pytest.mark.parametrize(
    ("check", "value", "reason"),
    [
        *(
            (check_name, name, "bad_name")
            for name in (None, "", "a b", "../up", "t;drop", "t\n", "é")
        ),
        *(
            (check_date, day, "bad_date")
            for day in (None, "2024-1-5", "20240105", "2024-02-30")
        ),
        (check_date, datetime(2024, 1, 5, 12), "bad_date"),
        *((check_phrase, phrase, "bad_phrase") for phrase in (None, "", "  ")),
    ],
)
def test_invalid_arguments_are_rejected(check, value, reason):
    with pytest.raises(JobRejectedError) as exc_info:
        check(value)
    assert exc_info.value.reason == reason
