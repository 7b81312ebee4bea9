"""Builders for small test corpora. All texts, insults, names, numbers and keys are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.tables import CORPUS_TABLES
from tests import feed

SYLLABLES = "ka lo mi ne su ta ri vo pe du an el or ü é".split()

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key size epoch score sketch fingerprint label place document host kept start length ids spans rule "
    "weight target features evidence _slice _seq _origin vector cluster distance cells norm count step words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "😀 語 語 İ \x00 \x1c",
    "a" * 3_000,
    "ha " * 2_000,
]


def generate_text(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns from (doc_id, text[, source]) tuples."""
    doc_rows = [
        (row[0], row[1], None, (*row, "web")[2], len(row[1] or "")) for row in rows
    ]
    return with_extra_columns(feed.make_df(spark, CORPUS_TABLES["documents"], doc_rows))


def with_extra_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, a duplicate row, a negative ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(9001, 40_000)], first_id))
    return [
        *rows,
        (first_id + 50, generate_text(9002)),
        (first_id + 50, generate_text(9002)),
        (-7, generate_text(9003)),
        (None, generate_text(9004)),
    ]


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return feed.make_df(spark, "doc_id long, label int", list(rows))


def write_corpus(
    spark: SparkSession,
    output_dir: Path,
    rows: Iterable[tuple],
    doc_labels: Iterable[tuple] = (),
) -> str:
    """Write the documents and labels tables. Each (doc_id, label) sets both quality and toxicity."""
    make_documents_df(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    label_rows = [(doc_id, label, label) for doc_id, label in doc_labels]
    feed.make_df(spark, CORPUS_TABLES["labels"], label_rows).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
