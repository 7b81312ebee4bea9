"""Tests for storing running digests as offsets and rebuilding them."""

import random

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import digest_offsets
from broadsheet.operators.enrich import enrich
from broadsheet.operators.projection import conform_to_schema
from broadsheet.plans import reloads
from broadsheet.schemas import DIGEST_COLUMNS
from broadsheet.sources import files
from broadsheet.sources.digest_store import DigestStore
from broadsheet.sources.tables import read_table
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.feed import article, make_reload
from tests.plans import collect_stage_metrics


@pytest.fixture
def digests(spark, tmp_path):
    return DigestStore(spark, str(tmp_path / "digests"))


def test_splitting_large_batches_preserves_digests(spark, digests, odd_dir):
    articles_df = read_table(spark, odd_dir, "articles")
    digests.write(articles_df, max_rows=9)
    expected_df = (
        enrich(articles_df, digests=True)
        .select("article_id", *DIGEST_COLUMNS)
        .distinct()
    )
    assert sorted_rows(digests.digests(articles_df)) == sorted_rows(expected_df)


@pytest.mark.parametrize("piece_chars", [1, 7, 1_000])
def test_digest_can_be_read_in_chunks_of_any_size(spark, digests, piece_chars):
    article_specs = [
        (1, "", 2),
        (2, None, 1),
        (3, "tide", 5),
        (4, "é moon", 1),
        (5, "later", 1),
    ]
    rows = [
        article(n, f"2024-01-05 0{n}:00", content=text)
        for n, text, copies in article_specs
        for _ in range(copies)
    ]
    digests.write(feed.table(spark, "articles", rows))
    ids_df = feed.make_df(spark, "article_id long", [(4,), (4,), (2,), (77,), (None,)])
    full_digests = {2: "\n~\n", 4: "\n~\n".join(["", "", *["tide"] * 5, " moon"])}
    assert sorted(
        collect_rows(digests.pieces(ids_df, "articles_by_date", piece_chars))
    ) == [
        (article_id, offset // piece_chars, digest[offset : offset + piece_chars])
        for article_id, digest in full_digests.items()
        for offset in range(0, len(digest), piece_chars)
    ]


def test_storage_is_linear_in_text_size_and_large_batch_spans_partitions(
    spark, digests
):
    rows = [
        article(n, content=random.Random(n).randbytes(100).hex()) for n in range(5_000)
    ]
    batch_df = feed.table(spark, "articles", rows)
    digests.write(batch_df)
    assert files.get_size_bytes(spark, digests.zone.path) < 5_000 * 200
    assert collect_rows(digests.read().agg(F.sum("date_end"))) == [
        (5_000 * (5_000 * 203 - 3),)
    ]

    distinct_times_df = enrich(batch_df).withColumn(
        "published_at", F.timestamp_seconds("article_id")
    )
    offsets_df = digest_offsets.with_offsets(
        conform_to_schema(distinct_times_df, digest_offsets.MEMBER_SCHEMA), max_rows=100
    )
    assert (
        max(
            size
            for _, size in collect_rows(
                offsets_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 2_500
    )


def test_offsets_can_exceed_max_string_size(spark, digests):
    duplicates_df = spark.range(3_000).withColumns(
        {"article_id": F.lit(1), "article_clean": F.repeat(F.lit("x"), 1_000_000)}
    )
    offsets_df = digest_offsets.with_offsets(
        conform_to_schema(duplicates_df, digest_offsets.MEMBER_SCHEMA), max_rows=100
    )
    assert collect_rows(offsets_df.select("copies", "date_start", "date_end")) == [
        (3_000, 0, 3_000 * 1_000_003 - 3)
    ]


def test_stored_digests_stay_in_sync_with_loads(spark, store):
    store.load(
        feed.table(
            spark,
            "articles",
            [article(n, phrase=f"phrase {n}", content="old") for n in range(3)],
        )
    )
    store.store_digests()
    rows = [article(7, content="new"), article(8, content="newer")]
    reload_rows = [
        make_reload(1, "2024-01-05", rows, phrase="phrase 0"),
        make_reload(2, "2024-01-05", [], phrase="phrase 1"),
    ]
    reloads.load_reloads(store, feed.table(spark, "reloads", reload_rows))
    rebuilt_df = store.compact_digests.digests(store.compact_digests.read())
    assert sorted_rows(rebuilt_df) == sorted_rows(
        store.raw.read().select("article_id", *DIGEST_COLUMNS)
    )
    assert rebuilt_df.count() == 3


def test_rebuild_shuffles_texts_but_not_digests(spark, digests):
    digests.write(feed.table(spark, "articles", feed.make_incompressible_pages()))
    metrics = collect_stage_metrics(
        spark,
        lambda: digests.digests(digests.read())
        .write.format("noop")
        .mode("append")
        .save(),
    )
    assert metrics["shuffled"] < 2_000_000


@pytest.mark.parametrize("task_bytes", [5_000, 1 << 30])
def test_selected_digests_match_with_and_without_chunking(spark, digests, task_bytes):
    rows = [
        *feed.make_incompressible_pages(pages=1, rows=9),
        *[article(20, page=2, content="tide")] * 2,
        article(21, page=2),
    ]
    articles_df = feed.table(spark, "articles", rows)
    is_selected = F.col("article_id").isin(0, 4, 7, 20, 21)
    digests.write(articles_df)
    rebuilt_df = digest_offsets.rebuild_digests(
        digests.read(), digests.read().filter(is_selected), task_bytes
    )
    expected_df = (
        enrich(articles_df, digests=True)
        .filter(is_selected)
        .select("article_id", *DIGEST_COLUMNS)
        .distinct()
    )
    assert sorted_rows(rebuilt_df) == sorted_rows(expected_df)
