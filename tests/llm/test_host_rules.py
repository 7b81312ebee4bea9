import random
from collections import Counter

import pytest

from broadsheet.llm import host_rules
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "é#", "<|>", " ", " ", "\n", "\r\n", " "]
    rows = [
        *make_edge_case_rows(),
        *(
            (n, "".join(rng.choices(fragments, k=rng.randint(0, 300))))
            for n in range(150)
        ),
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    result_df = host_rules.apply_host_rules(make_documents_df(spark, rows))
    assert sorted_rows(result_df.select("doc_id", *columns)) == sorted_rows(
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )
    assert result_df.filter("base_failed AND kept OR kept IS NULL").count() == 0


def test_drops_spam_host_but_keeps_valid_pages_of_small_host(spark):
    page_counts = {f"fine{n}": (30, 2 + n % 4) for n in range(30)} | {
        "spam": (4, 36),
        "small": (1, 2),
        None: (1, 30),
    }
    pages = [
        (generate_text(n) if n < n_valid else "short", host)
        for host, (n_valid, n_invalid) in page_counts.items()
        for n in range(n_valid + n_invalid)
    ]
    result_df = host_rules.apply_host_rules(
        make_documents_df(spark, [(n, *row) for n, row in enumerate(pages)])
    )
    kept_counts = dict(collect_rows(result_df.filter("kept").groupBy("host").count()))
    assert kept_counts == {
        host: n_valid for host, (n_valid, _) in page_counts.items() if host != "spam"
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    samples = [(rng.randint(5, 200), rng.betavariate(2, 8)) for _ in range(3_000)]
    host_counts = [
        (n_docs, sum(rng.random() < failure_rate for _ in range(n_docs)))
        for n_docs, failure_rate in samples
    ]
    assert host_rules.fit_beta_prior(
        feed.make_df(spark, "documents long, failures long", host_counts)
    ) == pytest.approx((2, 8), rel=0.1)


def test_empty_input(spark):
    assert host_rules.apply_host_rules(make_documents_df(spark, [])).count() == 0
