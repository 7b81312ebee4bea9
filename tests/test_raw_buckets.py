"""Tests for splitting raw zone buckets as they grow, including recovery from interrupted runs."""

import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from broadsheet.operators.batches import get_batch_keys
from broadsheet.operators.enrich import enrich
from broadsheet.plans.store import ArticleStore
from broadsheet.sources import files
from broadsheet.sources.buckets import Directory
from broadsheet.sources.state import JsonStateStore
from tests import feed
from tests.feed import article
from tests.stops import stop_at_step
from tests.test_storage import data_files, collect_urls

DAY = "2024-01-05"
BUCKET_BYTES = 100_000


@settings(deadline=None, database=None)
@given(st.frozensets(st.integers(1, 40)), st.integers(2, 9), st.data())
def test_split_moves_batches_only_from_target_bucket(bucket_ids, parts, data):
    before = Directory({DAY: bucket_ids | {0}})
    bucket = data.draw(st.sampled_from(sorted(before.buckets[DAY])))
    old_slots = before.slots(DAY)
    new_slots = before.split({(DAY, str(bucket)): parts}).slots(DAY)
    moves = {
        (old_slots[slot % len(old_slots)], owner)
        for slot, owner in enumerate(new_slots)
    }
    assert all(src == dst or src == bucket for src, dst in moves)
    assert parts <= sum(src == bucket for src, _ in moves) < 2 * parts


def test_split_divides_slots_evenly():
    directory = Directory().split({(DAY, "0"): 2}).split({(DAY, "1"): 3})
    assert Counter(directory.slots(DAY)) == {0: 4, 1: 1, 3: 1, 5: 1, 7: 1}


def make_batches_df(spark, article_ids, size: int = 2_000):
    rows = [
        article(n, phrase=f"phrase {n}", content=random.Random(n).randbytes(size).hex())
        for n in article_ids
    ]
    return feed.table(spark, "articles", rows)


@pytest.fixture
def store(spark, tmp_path, database):
    return ArticleStore(
        spark, str(tmp_path), database, "news", digests=False, bucket_bytes=BUCKET_BYTES
    )


def test_bytes_rewritten_per_batch_stay_bounded_as_partition_grows_tenfold(
    spark, store
):
    store.load(feed.table(spark, "articles", [article(-1, "2024-01-06")]))
    other_date_files = data_files(store.raw.path)
    for article_ids in (range(20), range(20, 60), range(60, 200)):
        store.load(make_batches_df(spark, article_ids))
        before = data_files(store.raw.path)
        store.load(make_batches_df(spark, [7]))
        assert (
            0
            < sum(file.stat().st_size for file in data_files(store.raw.path) - before)
            < 1.5 * BUCKET_BYTES
        )
    assert len({file.parent for file in before}) > 8 and other_date_files <= data_files(
        store.raw.path
    )
    assert collect_urls(store.raw.read()) == sorted(f"u{n}" for n in range(-1, 200))
    assert collect_urls(
        store.raw.read_batches(get_batch_keys(make_batches_df(spark, [3, 150])))
    ) == ["u150", "u3"]


def test_oversized_batch_does_not_cause_unbounded_splitting(spark, store):
    for _ in range(3):
        store.load(make_batches_df(spark, [1], size=BUCKET_BYTES * 3))
    assert [path.name for path in Path(store.raw.path, f"batch={DAY}").iterdir()] == [
        "bucket=0"
    ]


@pytest.mark.parametrize("step", range(1, 7))
def test_interrupted_split_does_not_lose_or_duplicate_rows(spark, store, step):
    store.load(make_batches_df(spark, range(20)))
    with stop_at_step(spark, step) as stop:
        store.load(make_batches_df(spark, range(15, 50)))
    store.load(make_batches_df(spark, range(15, 50)))
    assert stop.happened and collect_urls(store.raw.read()) == sorted(
        f"u{n}" for n in range(50)
    )


def test_recovers_split_that_wrote_only_new_buckets(spark, store, monkeypatch):
    store.load(make_batches_df(spark, range(20)))
    overwrite = files.overwrite_partitions

    def crash_after_partial_write(df, path, keys):
        overwrite(df.filter("bucket > 0"), path, keys)
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(files, "overwrite_partitions", crash_after_partial_write)
        store.load(make_batches_df(spark, range(20, 90)))
    assert store.raw.read().count() > 20
    store.publish()
    assert collect_urls(store.clean.read()) == sorted(f"u{n}" for n in range(20))


@pytest.mark.parametrize(("fixed_buckets", "added"), [(1, 1), (4, 1), (4, 60)])
def test_partition_with_fixed_bucket_count_is_migrated_on_next_load(
    spark, store, fixed_buckets, added
):
    partition_columns = {"batch": F.col("batch_date")} | files.bucket_columns(
        fixed_buckets, "phrase", "page"
    )
    files.create(
        enrich(make_batches_df(spark, range(10))).withColumns(partition_columns),
        store.raw.path,
        list(partition_columns),
    )
    assert collect_urls(
        store.raw.read_batches(get_batch_keys(make_batches_df(spark, [3])))
    ) == ["u3"]
    store.load(make_batches_df(spark, range(9, 10 + added)))
    assert collect_urls(store.raw.read()) == sorted(f"u{n}" for n in range(10 + added))
    assert all(
        file.parent.name.startswith("bucket=") for file in data_files(store.raw.path)
    )


def test_state_store_reads_latest_version(spark, tmp_path):
    state = JsonStateStore(spark, str(tmp_path / "state"))
    assert state.read() == {}
    state.update(kept="é")
    for number in range(10):
        state.update(number=number)
        assert state.read() == {"kept": "é", "number": number}
