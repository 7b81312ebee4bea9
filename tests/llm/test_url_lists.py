import random
import re
from datetime import timedelta

from broadsheet.llm import url_lists
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.plans import get_initial_plan

ENTRIES_DDL = "target string, action string, category string, effective_at timestamp, expires_at timestamp"
CAPTURES_DDL = "url string, fetched_at timestamp, target string, blocked int"


def day_timestamp(day_offset: int | None):
    return (
        None
        if day_offset is None
        else feed.to_utc("2024-01-01") + timedelta(day_offset)
    )


def evaluate_captures(spark, captures, entries):
    capture_rows = [(url, day_timestamp(day), "extra", 7) for url, day in captures]
    entry_rows = [
        (target, action, "why", day_timestamp(start), day_timestamp(end))
        for target, action, start, end in entries
    ]
    return url_lists.flag_blocked_captures(
        feed.make_df(spark, CAPTURES_DDL, capture_rows),
        feed.make_df(spark, ENTRIES_DDL, entry_rows),
    )


def test_interval_host_and_path_edge_cases(spark):
    entries = [
        ("Bad.example", "block", 10, None),
        ("bad.example", "allow", 10, None),
        ("bad.example", "remove", 20, None),
        ("https://bad.example/open/", "allow", 12, 15),
        ("always.example", "BLOCK", None, None),
        (None, "block", 0, None),
        ("ok.example", None, 0, None),
    ]
    cases = [
        ("http://bad.example", 9, False),
        ("http://bad.example", 10, True),
        ("http://user:pw@WWW.bad.example.:8080/x?y#z", 19, True),
        ("http://bad.example", 20, False),
        ("http://notbad.example/bad.example", 12, False),
        ("bad.example/open/page", 12, False),
        ("bad.example/opener", 12, True),
        ("bad.example/open", 15, True),
        ("http://always.example/" + "a/" * 5_000, -999, True),
        ("http://always.example", None, False),
        ("http://ok.example", 5, False),
        (None, 12, False),
        ("", 12, False),
    ]
    result_df = evaluate_captures(spark, [case[:2] for case in cases * 2], entries * 2)
    assert result_df.columns == ["url", "fetched_at", "target", "blocked", "rule"]
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_initial_plan(result_df)
    )
    expected = [
        (url, day_timestamp(day) and day_timestamp(day).replace(tzinfo=None), blocked)
        for url, day, blocked in cases * 2
    ]
    assert sorted_rows(result_df.select("url", "fetched_at", "blocked")) == sorted_rows(
        expected
    )


def test_hot_host_with_long_rule_history_matches_brute_force(spark):
    rng = random.Random(4)
    targets = ["hot.example", "hot.example/a", "www.hot.example", "cold.example"]
    entries = [
        (target, rng.choice(url_lists.ACTIONS), start, rng.choice([None, start + 3]))
        for target in targets
        for start in rng.sample(range(300), 40)
    ]
    urls = [
        "hot.example/",
        "hot.example/a/1",
        "www.hot.example/a",
        "cold.example/a",
        "other.example/",
    ]
    captures = [(rng.choice(urls), rng.randrange(-5, 310)) for _ in range(600)]

    def resolve_action(url: str, day: int) -> str | None:
        for target in (
            "www.hot.example",
            "hot.example/a",
            "hot.example",
            "cold.example",
        ):
            prior_entries = [
                entry
                for entry in entries
                if entry[0] == target and entry[2] <= day and target in url
            ]
            _, action, _, end = max(
                prior_entries,
                key=lambda entry: entry[2],
                default=(None, "remove", None, None),
            )
            if action != "remove" and (end is None or day < end):
                return action
        return None

    expected = [
        (url, day_timestamp(day).replace(tzinfo=None), resolve_action(url, day))
        for url, day in captures
    ]
    assert sorted_rows(
        evaluate_captures(spark, captures, entries).select(
            "url", "fetched_at", "rule.action"
        )
    ) == sorted_rows(expected)


def test_empty_entries_or_captures(spark):
    assert collect_rows(
        evaluate_captures(spark, [("http://a.example", 1)], []).select(
            "blocked", "rule"
        )
    ) == [(False, None)]
    assert evaluate_captures(spark, [], [("a.example", "block", 0, None)]).count() == 0
