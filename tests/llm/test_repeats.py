import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from broadsheet.llm import repeats, suffix_sort
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text


def test_shifts_map_every_position_pair_into_difference_cover():
    remainders = np.arange(suffix_sort.PERIOD)
    for shifted in (
        remainders[:, None] + suffix_sort.SHIFTS,
        remainders + suffix_sort.SHIFTS,
    ):
        assert np.isin(shifted % suffix_sort.PERIOD, suffix_sort.DIFFERENCE_COVER).all()


BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\0", b"\xff", b"ab" * 30, b"a" * 70, b"\0" * 40]
)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(BYTE_FRAGMENTS, max_size=12).map(b"".join), st.sampled_from([1, 7, 1_000])
)
def test_concatenated_buckets_form_suffix_array(text, bucket_size):
    buckets = suffix_sort.iter_sorted_buckets(text, np.arange(len(text)), bucket_size)
    assert [offset for bucket in buckets for offset in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data) + 2, bool)
        for offset in range(len(data) - min_length + 1):
            if data[offset : offset + min_length] in seen:
                removed_mask[offset + 1 : offset + 1 + min_length] = True
            seen.add(data[offset : offset + min_length])
        spans = [
            tuple(pair)
            for pair in np.flatnonzero(np.diff(removed_mask)).reshape(-1, 2).tolist()
        ]
        results[doc_id] = (
            len(data),
            bytes(np.frombuffer(data, np.uint8)[~removed_mask[1:-1]]),
            spans,
        )
    return [
        (
            (doc_id, *results[doc_id])
            if doc_id is not None
            else (doc_id, len(text.encode()), text.encode(), [])
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    line = generate_text(2, 11)
    texts = [
        f"{generate_text(n, 30)}#{passage[5 : 5 + size]}%{n}"
        for n, size in enumerate([98, 99, 100, 101, 99, 400], 10)
    ]
    texts += [
        f"{generate_text(n, 25)} {line} {generate_text(n % 9, 25)}"
        for n in range(20, 60)
    ]
    texts += [
        passage.replace(rng.choice(passage.split()), "changed", 1) for _ in range(15)
    ] + [generate_text(3)] * 30
    texts += [
        passage[:150] + " and again " + passage[:150],
        passage[:60],
        passage[60:130],
        "abc" * 34,
        "x" * 100,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "options",
    [{}, {"max_passages": 3, "bucket_size": 200}, {"min_length": 32}],
    ids=["usual", "crowded", "short"],
)
def test_remove_repeats_matches_brute_force(spark, rows, options):
    result_df = repeats.remove_repeats(make_documents_df(spark, rows), **options)
    assert sorted_rows(result_df) == sorted_rows(
        brute_force(rows, options.get("min_length", 100))
    )


def test_skewed_anchors_are_split_into_bounded_blocks(spark, monkeypatch):
    boilerplate = generate_text(5, 22)
    levels = []
    original_sort_blocks = repeats._sort_blocks
    rows = [
        (n, f"{generate_text(n, 6)}{boilerplate[n % 7 :]}{generate_text(n + 1_000, 6)}")
        for n in range(10, 150)
    ]

    def sort_blocks_spy(passages, min_length, bucket_size, next_level=None):
        levels.append(next_level)
        assert passages.groupBy("anchor").count().filter("count > 16").isEmpty()
        return original_sort_blocks(passages, min_length, bucket_size, next_level)

    monkeypatch.setattr(repeats, "_sort_blocks", sort_blocks_spy)
    result_df = repeats.remove_repeats(make_documents_df(spark, rows), max_passages=4)
    assert sorted_rows(result_df) == sorted_rows(brute_force(rows, 100)) and 2 in levels


def test_only_one_distinct_text_per_doc_id_is_compared(spark):
    texts = sorted(
        [generate_text(1), "other " + generate_text(1)],
        key=lambda text: hashlib.sha256(text.encode()).digest(),
    )
    rows = [(1, generate_text(1)), (2, texts[0]), (2, texts[0])]
    result_df = repeats.remove_repeats(make_documents_df(spark, [*rows, (2, texts[1])]))
    assert sorted_rows(result_df) == sorted_rows(
        [*brute_force(rows, 100), (2, len(texts[1].encode()), texts[1].encode(), [])]
    )


def test_detects_repeat_across_chunk_boundary(spark):
    random_text = random.Random(1).randbytes(600_000).hex()
    boundary = 1 << repeats.PLACE_BITS
    actual = collect_rows(
        repeats.remove_repeats(
            make_documents_df(
                spark,
                [(1, random_text[boundary - 400 : boundary + 300]), (2, random_text)],
            )
        )
    )
    assert {doc_id: spans for doc_id, *_, spans in actual} == {
        1: [],
        2: [(boundary - 400, boundary + 300)],
    }


def test_drop_repeats_preserves_multibyte_characters_and_columns(spark):
    # In UTF-8, "ä" and "Ĥ" share their last byte, and "é" and "ü" share their first byte.
    passage = generate_text(1, 40)
    rows = [
        (1, f"ä{passage}é"),
        (2, f"Ĥ{passage}ü"),
        (3, f"ä{passage}é"),
        (4, None),
        (5, ""),
        (None, passage),
    ]
    input_df = make_documents_df(spark, [*rows, rows[1]]).withColumn(
        "marks", F.lit("extra")
    )
    deduplicated_df = repeats.drop_repeats(input_df)
    assert (
        deduplicated_df.columns == input_df.columns
        and deduplicated_df.filter("marks = 'extra'").count() == 7
    )
    expected = [rows[0], (2, "Ĥü"), (2, "Ĥü"), (3, ""), *rows[3:]]
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        expected
    )


def test_empty_input(spark):
    assert repeats.remove_repeats(make_documents_df(spark, [])).count() == 0
    assert repeats.drop_repeats(make_documents_df(spark, [])).collect() == []
