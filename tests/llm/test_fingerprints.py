import pytest
from pyspark.sql import functions as F

from broadsheet.llm import fingerprints
from tests import feed
from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = [word.lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    rows = make_edge_case_rows()
    sketch_cols = (
        fingerprints.sketch_text("text", scale).alias(f"scale_{scale}")
        for scale in (1, 8)
    )
    actual = collect_rows(make_documents_df(spark, rows).select("text", *sketch_cols))
    assert len(actual) == len(rows)
    for text, all_hashes, sampled_hashes in actual:
        assert len(all_hashes) == len(shingles(text)) and all_hashes == sorted(
            set(all_hashes)
        )
        assert sampled_hashes == [value for value in all_hashes if value < 2**60]


def test_containment_detects_short_text_in_long_text(spark):
    short_text = generate_text(1, 800)
    long_text = generate_text(2, 30_000)
    first_half = short_text[: len(short_text) // 2]
    pairs = [
        (short_text, f"{long_text} {short_text}"),
        (f"{long_text} {short_text}", short_text),
        (short_text, f"{first_half} {long_text}"),
        (short_text, long_text),
    ]
    pairs += [(None, ""), ("", short_text)]
    pairs_df = feed.make_df(spark, "a string, b string", pairs)
    actual = collect_rows(
        pairs_df.select(
            fingerprints.estimate_containment(
                fingerprints.sketch_text("a"), fingerprints.sketch_text("b")
            )
        )
    )
    exact = [len(shingles(a) & shingles(b)) / len(shingles(a)) for a, b in pairs[:4]]
    assert [value for (value,) in actual] == pytest.approx(
        [*exact, None, None], abs=0.1
    )


def test_containment_is_exact_without_sampling(spark):
    words = split_words(generate_text(3, 200))
    pairs = [
        (" ".join(words[:size]), " ".join(words[20:])) for size in (5, 24, 25, 60, 200)
    ]
    pairs += [("Two words", "two  WORDS"), ("two words", "other words")]
    pairs_df = feed.make_df(spark, "a string, b string", pairs)
    actual = collect_rows(
        pairs_df.select(
            fingerprints.estimate_containment(
                fingerprints.sketch_text("a", 1), fingerprints.sketch_text("b", 1)
            )
        )
    )
    assert actual == [
        (len(shingles(a) & shingles(b)) / len(shingles(a)),) for a, b in pairs
    ]


def test_excerpt_sketch_is_subset_of_document_sketch(spark):
    words = split_words(generate_text(4, 120))
    excerpts = [
        (" ".join(words[start:end]),)
        for end in range(120, 4, -1)
        for start in range(end - 4)
    ]
    sketches_df = feed.make_df(spark, "text string", excerpts).select(
        fingerprints.sketch_text("text")
    )
    document_sketch, *excerpt_sketches = (
        set(hashes) for (hashes,) in collect_rows(sketches_df)
    )
    assert (
        document_sketch
        and set() in excerpt_sketches
        and all(sketch <= document_sketch for sketch in excerpt_sketches)
    )


def test_merged_sketch_contains_exactly_its_inputs(spark):
    texts = [generate_text(seed, 600) for seed in range(4)]
    sketches_df = fingerprints.sketch_documents(
        make_documents_df(spark, [*enumerate(texts), (4, None)])
    )
    merged = fingerprints.merge_sketches(sketches_df.filter(F.col("doc_id") < 3))
    assert dict(
        collect_rows(fingerprints.estimate_containment_in_merged(sketches_df, merged))
    ) == {0: 1, 1: 1, 2: 1, 3: 0, 4: None}


def test_empty_input(spark):
    assert fingerprints.sketch_documents(make_documents_df(spark, [])).count() == 0
