"""Tests for the persisted trigram index, using synthetic text."""

import random

import pytest

from broadsheet.arguments import JobRejectedError
from broadsheet.operators import trigrams
from broadsheet.plans import reloads
from broadsheet.plans.store import ArticleStore
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.feed import article, make_reload
from tests.plans import count_scanned_rows, collect_stage_metrics
from tests.stops import stop_at_step
from tests.test_storage import data_files


def run_search(store, *phrases: str | None) -> list[tuple]:
    searches_df = feed.table(
        store.spark,
        "saved_searches",
        [{"search_id": n, "phrase": p} for n, p in enumerate(phrases)],
    )
    return sorted_rows(
        store.search_index.search(searches_df).select("search_id", "url")
    )


def load_and_index(store, rows: list[dict]):
    store.load(feed.table(store.spark, "articles", rows))
    store.search_index.build()
    return store


def test_index_search_matches_full_scan_including_short_phrases(spark, store):
    rng = random.Random(1)

    def make_text(max_length: int) -> str:
        return "".join(rng.choices("abB é😀\0%", k=rng.randint(1, max_length)))

    rows = [
        article(
            n,
            title=[None, "", make_text(6)][n % 3],
            description=make_text(3),
            content=make_text(30),
        )
        for n in range(80)
    ]
    rows += [
        *rows[:3],
        article(None, url="no id", content="ab" * 20_000 + "z"),
        article(99),
    ]
    phrases = [
        *(make_text(5) for _ in range(150)),
        "z",
        "bz",
        "abz",
        "zz",
        None,
        "",
        "  ",
    ]
    expected = [
        (search_id, row["url"])
        for search_id, phrase in enumerate(phrases)
        for row in rows
        if (phrase or "").strip(" ")
        and any(
            phrase.lower() in (row.get(name) or "").lower()
            for name in ("title", "description", "content")
        )
    ]
    assert run_search(load_and_index(store, rows), *phrases) == sorted_rows(expected)
    assert run_search(store, "É", "bz") == sorted_rows(
        [(0, url) for _, url in run_search(store, "é")] + [(1, "no id")]
    )


def test_small_block_postings_return_rows_containing_all_trigrams(spark):
    texts = ["harbour gate", "gate", "gat ate", "late", "agate"] * 3
    df = feed.table(
        spark,
        "articles",
        [article(n, f"2024-01-0{n % 2 + 1}", title=t) for n, t in enumerate(texts)],
    )
    postings_df = trigrams.build_postings(df, df["article_id"], block_bytes=30)
    candidates_df = trigrams.candidates(
        postings_df, feed.make_df(spark, "needle string", [("gate",)])
    )
    assert sorted(address for *_, address in collect_rows(candidates_df)) == [
        n for n in range(15) if n % 5 != 3
    ]


def test_search_prunes_postings_and_scans_only_candidate_buckets(
    spark, tmp_path, database
):
    random_texts = [
        random.Random(n).randbytes(300).decode("latin-1") for n in range(400)
    ]
    rows = [
        article(n, phrase=f"phrase {n}", content=text)
        for n, text in enumerate(random_texts)
    ]
    store = ArticleStore(
        spark, str(tmp_path), database, "news", digests=False, buckets=8
    )
    load_and_index(store, [*rows, article(400, title="The Lighthouse")])
    phrases_df = feed.make_df(spark, "needle string", [("lighthouse",)])
    candidates_df = store.search_index.candidates(phrases_df)
    assert (
        collect_rows(candidates_df.select("url")) == [("u400",)]
        and count_scanned_rows(candidates_df) < 100
    )

    postings_df = store.search_index.lists()
    assert (
        count_scanned_rows(trigrams.candidates(postings_df, phrases_df))
        < postings_df.count() / 3
    )


def test_reload_indexing_is_incremental_and_idempotent(spark, store):
    load_and_index(
        store,
        [
            article(1, title="old tide"),
            article(2, title="old moon", page=2),
            article(3, "2024-01-06"),
        ],
    )
    initial_files = data_files(store.search_index.path)
    pending = [
        make_reload(1, "2024-01-05", [article(4, title="new tide")]),
        make_reload(2, "2024-01-06", []),
    ]
    reloads.load_reloads(store, feed.table(spark, "reloads", pending))
    updated_files = data_files(store.search_index.path)
    reloads.load_reloads(store, feed.table(spark, "reloads", pending))

    assert initial_files < updated_files == data_files(store.search_index.path)
    (new_file,) = (
        str(path) for path in updated_files - initial_files if "lists" in path.parts
    )
    assert {b"new", b"moo"} & {
        gram for (gram,) in collect_rows(spark.read.parquet(new_file).select("gram"))
    } == {b"new"}
    for _ in range(2):
        assert run_search(store, "old", "tide") == [(0, "u2"), (1, "u4")]
        store.search_index.build()
    assert store.search_index.lists().filter("batch_date = '2024-01-06'").isEmpty()


@pytest.mark.parametrize("step", [1, 2, 5])
def test_index_covers_all_stored_rows_after_interrupted_load(spark, store, step):
    load_and_index(store, [article(1, title="first tide")])
    with stop_at_step(spark, step):
        store.load(feed.table(spark, "articles", [article(2, title="second tide")]))
    assert (
        run_search(store, "tide")
        == [(0, url) for (url,) in collect_rows(store.raw.read().select("url"))]
        != []
    )


def test_new_session_can_search_index_after_bucket_split(
    spark, store, tmp_path, database
):
    with pytest.raises(JobRejectedError, match="no_index"):
        run_search(store, "tide")
    load_and_index(
        store, [article(n, phrase=f"phrase {n}", title=f"tide {n}.") for n in range(10)]
    )
    reopened_store = ArticleStore(
        spark.newSession(), str(tmp_path / "root"), database, "news", bucket_bytes=1_000
    )
    reopened_store.load(
        feed.table(reopened_store.spark, "articles", [article(10, title="tide 7.")])
    )
    assert len({path.parent for path in data_files(reopened_store.raw.path)}) > 2
    assert run_search(reopened_store, "tide 7.", "3.") == [
        (0, "u10"),
        (0, "u7"),
        (1, "u3"),
    ]


def test_interrupted_build_keeps_previous_index_active(spark, store):
    previous_dir = load_and_index(
        store, [article(1, title="tide")]
    ).search_index.folder()
    with stop_at_step(spark, 1):
        store.search_index.build()
    assert store.search_index.folder() == previous_dir and run_search(
        store, "tide"
    ) == [(0, "u1")]


def test_postings_are_emitted_in_sorted_runs_of_bounded_size(spark):
    df = feed.table(
        spark,
        "articles",
        [article(n, title=random.Random(n).randbytes(40).hex()) for n in range(40)],
    )
    df, results = df.coalesce(1), {}
    for run_bytes in (10_000, 10**9):
        postings = collect_rows(
            trigrams.build_postings(df, df["article_id"], 300, run_bytes).select(
                "gram", "addresses"
            )
        )
        results[run_bytes] = sorted(postings), sum(
            a[0] > b[0] for a, b in zip(postings, postings[1:])
        )
    assert (
        results[10_000][0] == results[10**9][0]
        and results[10_000][1] > results[10**9][1] == 0
    )


def test_build_does_not_buffer_all_task_postings_in_memory(spark, tmp_path, database):
    rows = [
        article(n, content=random.Random(n).randbytes(1_000).hex())
        for n in range(2_000)
    ]
    store = ArticleStore(spark, str(tmp_path), database, "news", digests=False)
    store.load(feed.table(spark, "articles", rows))
    assert collect_stage_metrics(spark, store.search_index.build)["memory"] < 15_000_000
