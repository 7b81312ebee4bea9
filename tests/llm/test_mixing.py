import random
import re
from collections import Counter, defaultdict

import pytest

from broadsheet.llm import mixing
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.plans import get_initial_plan


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["B", "a", "a", "é", None]
    generated_rows = [
        (n, generate_text(n, rng.randint(1, 300)), rng.choice(sources))
        for n in range(200)
    ]
    return [
        *generated_rows,
        *((*row, "hot") for row in make_edge_case_rows()),
        (500, "two words", "tiny"),
        (501, None, "void"),
    ]


def reference_targets(sizes: Counter, weights: dict) -> dict:
    targets, remaining = {}, dict(weights)
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            remaining.values()
        )
        capped = [
            source
            for source in remaining
            if words_per_weight * remaining[source] > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: words_per_weight * weight
                for source, weight in remaining.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        remaining = {
            source: weight
            for source, weight in remaining.items()
            if source not in capped
        }


def test_sampled_words_match_each_source_budget(spark, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )

    input_df = make_documents_df(spark, rows)
    weights = mixing.cycling_weights([1, 2, 3])
    sizes_df = mixing.compute_document_sizes(input_df)
    result_df = mixing.count_sampled_words(sizes_df, mixing.plan_mix(sizes_df, weights))
    actual = collect_rows(result_df)
    words_by_source = Counter()
    truncated_counts = Counter()
    assert sorted_rows([row[:2] for row in actual]) == sorted_rows(
        [(doc_id, len(split_words(text))) for doc_id, text, _ in rows]
    )
    for _, size, source_size, target, n_sampled, source in actual:
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(targets[source]),
        ) and 0 <= n_sampled <= 3 * size
        words_by_source[source] += n_sampled
        truncated_counts[source] += bool(size and n_sampled % size)
    assert words_by_source == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert max(truncated_counts.values()) == 1

    mixed_df = mixing.mix_documents(input_df, weights)
    assert set(mixed_df.columns) == set(input_df.columns) and not re.search(
        "Python|Arrow|Pandas", get_initial_plan(mixed_df)
    )
    original_texts = {doc_id: text for doc_id, text, _ in rows}
    actual_word_counts = defaultdict(int)
    for doc_id, text in collect_rows(mixed_df.select("doc_id", "text")):
        assert original_texts[doc_id].startswith(text) and split_words(text)
        actual_word_counts[doc_id] += len(split_words(text))
    expected_word_counts = Counter()
    for doc_id, *_, n_sampled, _ in actual:
        expected_word_counts[doc_id] += n_sampled
    assert actual_word_counts == +expected_word_counts


def test_named_weights_with_many_duplicate_rows(spark):
    rows = [(1, "a b c d", "flood")] * 50 + [
        (2, "e f", "left out"),
        (3, "g " * 100, None),
    ]
    weights = mixing.named_weights({"flood": 1, None: 1})
    mixed_df = mixing.mix_documents(
        make_documents_df(spark, rows), weights, share=200 / 302
    )
    assert Counter(collect_rows(mixed_df.select("text", "epoch"))) == {
        ("a b", 0): 50,
        ("g " * 100, 0): 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(spark, rows):
    assert (
        mixing.mix_documents(
            make_documents_df(spark, rows), mixing.cycling_weights([1])
        ).count()
        == 0
    )
