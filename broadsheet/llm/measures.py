"""Word, line and character metrics for quality rules and quality models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from broadsheet.llm.texts import as_bytes, split_words, make_text_udf

# Maps each metric name to the characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_stops": b".?",
    "n_commas": b",;:",
    "n_exclamations": b"!",
}
WORD_METRICS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
)
LINE_METRICS = ("n_lines", "n_dup_lines")
TEXT_METRICS = (*WORD_METRICS, *LINE_METRICS, *CHARACTER_CLASSES)

SHORT_WORD_LENGTH = 3


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of all ``TEXT_METRICS`` over the full text. All are 0 for a null or empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    trigrams that occur more than once, including the first occurrence.
    """
    return make_text_udf(
        _compute_batch_metrics, ", ".join(f"{name} long" for name in TEXT_METRICS)
    )(text)


def _compute_batch_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    word_stats = np.array(
        [
            _count_distinct_and_repeated_words(codes, len(words.vocabulary))
            for codes in words.by_text(words.codes)
        ]
    )
    text_bytes = as_bytes(texts)
    line_stats = np.array(
        [_count_total_and_duplicate_lines(text) for text in text_bytes]
    )
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in text_bytes
        ]
    )
    char_counts = [
        histograms[:, list(chars)].sum(axis=1) for chars in CHARACTER_CLASSES.values()
    ]
    columns = [
        words.counts,
        words.total(lengths),
        words.total(lengths <= SHORT_WORD_LENGTH),
        *word_stats.T,
        *line_stats.T,
    ]
    return [column.astype(np.int64) for column in (*columns, *char_counts)]


def _count_distinct_and_repeated_words(
    codes: np.ndarray, vocab_size: int
) -> tuple[int, int]:
    """Count the distinct words, and the words covered by repeated trigrams."""
    num_distinct = np.count_nonzero(np.diff(np.sort(codes), prepend=-1))
    bigrams = codes[:-2] * vocab_size + codes[1:-1]
    if vocab_size**3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * vocab_size + codes[2:]
    order = np.argsort(trigrams)
    dup_indices = np.flatnonzero(trigrams[order[1:]] == trigrams[order[:-1]])
    is_covered = np.zeros(len(codes), bool)
    is_covered[
        np.concatenate([order[dup_indices], order[dup_indices + 1]])[:, None]
        + np.arange(3)
    ] = True
    return num_distinct, np.count_nonzero(is_covered)


def _count_total_and_duplicate_lines(text: bytes) -> tuple[int, int]:
    non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
    return len(non_blank_lines), len(non_blank_lines) - len(set(non_blank_lines))
