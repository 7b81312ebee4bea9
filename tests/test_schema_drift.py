"""Check JSON field profiling against plain Python. The bodies are synthetic, and some are deliberately malformed."""

import json
import re
from collections import Counter, defaultdict

import pytest

from broadsheet.analytics import schema_drift
from broadsheet.queries import fetching
from broadsheet.sources.tables import read_table
from tests import feed
from tests.compare import collect_rows, sorted_rows

FIELDS = "title author description url urlToImage publishedAt content source source.id source.name".split()
DECLARED_PATHS = {
    "$",
    "$.status",
    "$.totalResults",
    "$.articles",
    "$.articles[]",
    *(f"$.articles[].{f}" for f in FIELDS),
}
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def walk_json(value: object, path: str = "$"):
    yield path, JSON_TYPE_NAMES.get(type(value), "number")
    for key, member in value.items() if isinstance(value, dict) else ():
        yield from walk_json(member, path + "." + re.sub(r"[.\[\\]", r"\\\g<0>", key))
    for element in value if isinstance(value, list) else ():
        yield from walk_json(element, path + "[]")


def reference_field_stats(responses_df) -> list[tuple]:
    occurrences = defaultdict(list)
    for _, fetched_at, code, body in set(
        collect_rows(responses_df.select("response_id", "fetched_at", "code", "body"))
    ):
        try:
            document = json.loads(body or "", parse_constant=int)
        except ValueError:
            continue
        if 200 <= (code or 0) <= 299 and isinstance(document, dict):
            for field, count in Counter(walk_json(document)).items():
                occurrences[field].append((count, fetched_at.date()))
    stats = {field: list(zip(*records)) for field, records in occurrences.items()}
    return [
        (*f, sum(counts), len(counts), min(days), max(days), f[0] in DECLARED_PATHS)
        for f, (counts, days) in stats.items()
    ]


@pytest.mark.parametrize("feed_dir", ["odd_dir", "sample_dir"])
def test_schema_drift_query_matches_reference(spark, request, feed_dir):
    data_dir = request.getfixturevalue(feed_dir)
    result = fetching.response_schema_drift(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "string",
        "bigint",
        "bigint",
        "date",
        "date",
        "boolean",
    ]
    assert sorted_rows(result) == sorted_rows(
        reference_field_stats(read_table(spark, data_dir, "responses"))
    )


@pytest.mark.parametrize("levels_per_pass", [3, schema_drift.LEVELS_PER_PASS])
def test_handles_special_keys_duplicate_keys_extreme_numbers_and_deep_nesting(
    spark, levels_per_pass
):
    bodies = [
        '{"a.b": 1, "a": {"b": "1"}, "x[]": [], "x": [null, [true]], "": {"": 0}, "\\\\": 1, "\\u00e9": 2, "É": 3}',
        '{"k": {"lost": 1}, "K": 1, "k": [2], "status": null}',
        f' \n{{"big": {"9" * 60}, "small": -1.5e-300, "huge": 1e999, "text": "null"}}\t',
        '{"deep": ' + "[" * 9 + '{"n": 1}, {"n": 1}, {"n": "1"}, null' + "]" * 9 + "}",
        "{}",
        *[
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1,}',
            "{}, {}",
            '{} "x"',
            "{}]",
            '{"a": "\n"}',
            "7",
            *feed.BAD_BODIES,
        ],
    ]
    rows = [
        feed.make_response(n, body, fetched=f"2024-01-{n + 1:02} 23:30")
        for n, body in enumerate(bodies)
    ]
    responses_df = feed.table(
        spark,
        "responses",
        [*rows, *rows[:4] * 3, feed.make_response(99, '{"refused": 1}', 429)],
    )
    assert sorted_rows(
        schema_drift.profile_json_fields(responses_df, levels_per_pass)
    ) == sorted_rows(reference_field_stats(responses_df))
