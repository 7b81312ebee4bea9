"""Tests for response decoding. The malformed bodies are synthetic."""

from broadsheet.analytics import fetches
from broadsheet.plans import ingest
from broadsheet.sources import responses
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.feed import at, entry, make_envelope, make_response


def decode(spark, *rows):
    return responses.decode(feed.table(spark, "responses", list(rows)))


def test_body_must_be_single_json_object_with_articles_array(spark):
    invalid = [
        *feed.BAD_BODIES,
        '{"articles":[]}{"articles":[]}',
        '{"articles":[]},{"articles":[]}',
    ]
    invalid += [
        '{"articles":[]}]}',
        '{"articles":[]}],"x":[1',
        '{"articles":[NaN]}',
        '{"articles":""}',
    ]
    valid = [
        '{"articles":[]}',
        ' {\n"x":{"articles":1},"articles":[1,null],"status":"error"}\r\n',
    ]
    decoded = decode(
        spark, *(make_response(i, body) for i, body in enumerate(invalid + valid))
    )
    reasons = dict(collect_rows(decoded.select("body", "reason")))
    assert reasons == dict.fromkeys(invalid, "malformed") | dict.fromkeys(valid)


def test_body_with_forged_end_sentinel_is_malformed(spark):
    forged = '{"articles":[{"url":"x"}]},{"status":"_end"}]} junk'
    assert collect_rows(
        decode(spark, make_response(1, forged)).select("reason", "article_count")
    ) == [("malformed", None)]


def test_invalid_total_becomes_null_without_affecting_articles(spark):
    totals = {
        "7": 7,
        "-7": -7,
        '"7"': None,
        "7.5": None,
        "7.0": None,
        "2147483648": None,
        "[7]": None,
    }
    totals |= {'{"a":1,"a":2}': None, "null": None, "9" * 30: None, '7,"other":"7"': 7}
    rows = [
        make_response(i, f'{{"totalResults":{total},"articles":[{{}}]}}')
        for i, total in enumerate(totals)
    ]
    result = fetches.parse_response_envelopes(
        feed.table(spark, "responses", rows)
    ).orderBy("response_id")
    assert collect_rows(result.select("total_results", "article_count")) == [
        (total, 1) for total in totals.values()
    ]


def test_completeness_supports_totals_beyond_32_bits(spark):
    responses_df = feed.table(
        spark,
        "responses",
        [
            make_response(
                1, make_envelope(entry("u1"), entry("u2"), total=3_000_000_001)
            )
        ],
    )
    assert collect_rows(
        fetches.compute_search_completeness(responses_df).select(
            "total_results", "pages_needed"
        )
    ) == [(3_000_000_001, 1_500_000_001)]
    assert collect_rows(
        fetches.pending_requests(responses_df).select("first_page", "last_page")
    ) == [(2, 1_500_000_001)]


def test_invalid_entry_does_not_affect_other_entries(spark):
    body = make_envelope(
        entry("u1", "2021-06-28"), 7, entry("u3", title="😀\n"), entry("u4", None)
    )
    articles = responses.explode_articles(decode(spark, make_response(1, body)))
    assert collect_rows(
        articles.select("position", "url", "title", "published_at", "rejected")
    ) == [
        (1, "u1", None, None, True),
        (2, None, None, None, False),
        (3, "u3", "😀\n", at("2024-01-05 12:00"), False),
        (4, "u4", None, None, False),
    ]


def test_split_writes_two_outputs_and_preserves_error_text(spark, tmp_path):
    rows = [make_response(1, make_envelope())] * 2 + [
        make_response(2, "denied 100%", 401),
        make_response(3, None, 500),
    ]
    rows += [make_response(4, make_envelope(), None), make_response(5, "{oops")]
    ingest.split_responses(
        feed.table(spark, "responses", rows), str(tmp_path / "calls")
    )
    accepted = spark.read.parquet(str(tmp_path / "calls" / "outcome=accepted"))
    rejected = spark.read.parquet(str(tmp_path / "calls" / "outcome=rejected"))
    assert collect_rows(accepted.select("response_id")) == [(1,)]
    assert sorted_rows(rejected.select("response_id", "reason", "error", "body")) == [
        (
            2,
            "http_error",
            "Error: returned code is 401. body: denied 100%",
            "denied 100%",
        ),
        (3, "http_error", "Error: returned code is 500. body: ", None),
        (4, "no_answer", None, make_envelope()),
        (5, "malformed", None, "{oops"),
    ]


def test_loads_response_files_and_quarantines_malformed_lines(spark, tmp_path):
    body = make_envelope(entry("u1", source_id="wire"), entry("u2", "soon"))
    for day, lines in {
        "2024-01-05": [body, body[:-2], make_envelope(), body],
        "2024-01-06": ["<html>"],
    }.items():
        partition_dir = tmp_path / "inbox" / f"batch_date={day}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "saved.json").write_text("\n".join(lines))
    counts = ingest.load_response_files(
        spark, str(tmp_path / "inbox"), str(tmp_path / "out")
    )
    assert [row[1:] for row in sorted_rows(counts)] == [(4, 1, 4, 2), (1, 1, 0, 0)]
    bad_lines = spark.read.parquet(str(tmp_path / "out" / "bad_lines"))
    assert sorted_rows(bad_lines.select("line")) == [("<html>",), (body[:-2],)]


def test_whole_file_mode_reads_multiline_body(spark, tmp_path):
    partition_dir = tmp_path / "inbox" / "batch_date=2024-01-05"
    partition_dir.mkdir(parents=True)
    (partition_dir / "saved.json").write_text(
        make_envelope(entry("u1"), entry("u2")).replace(", ", ",\n")
    )
    counts = ingest.load_response_files(
        spark, str(partition_dir.parent), str(tmp_path / "out"), whole_files=True
    )
    assert [row[1:] for row in collect_rows(counts)] == [(1, 0, 2, 0)]


def test_empty_input_directory_loads_no_rows(spark, tmp_path):
    assert (
        ingest.load_response_files(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 0
    )
