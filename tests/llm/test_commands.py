"""Tests for the corpus operator CLI. The email address and hosts are synthetic."""

import pytest

from broadsheet.llm.cli import main
from tests import feed
from tests.compare import collect_rows
from tests.llm.corpus import make_documents_df, generate_text, split_words
from tests.llm.test_classifiers import generate_toxic_text
from tests.llm.test_url_lists import ENTRIES_DDL, day_timestamp


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name, df):
        df.write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Run a command, writing to a directory named after it, and return the output path and DataFrame."""

    def run_command(command, input_path, *options):
        output_path = str(tmp_path / command)
        assert main([command, input_path, output_path, *options], spark) == 0
        return output_path, spark.read.parquet(output_path)

    return run_command


def test_commands_can_be_chained(spark, stored, run):
    text_with_excerpt = f"ann@mail.example.com #{generate_text(1)[:300]}"
    input_df = make_documents_df(
        spark,
        [
            (1, generate_text(1), "a"),
            (2, generate_text(1), "a"),
            (3, text_with_excerpt, "b"),
            (4, None, "b"),
        ],
    )
    path, _ = run("drop-near-duplicates", stored("given", input_df))
    path, _ = run("drop-repeats", path)
    path, redacted_df = run("redact", path)
    assert redacted_df.columns == input_df.columns
    texts = {
        doc_id: (text, n_chars)
        for doc_id, text, n_chars in collect_rows(
            redacted_df.select("doc_id", "text", "n_chars")
        )
    }
    assert texts == {
        1: (generate_text(1), len(generate_text(1))),
        3: ("[EMAIL] #", 9),
        4: (None, None),
    }

    path, mixed_df = run("mix", path, "a=1", "--share", "0.5")
    assert [
        (doc_id, len(split_words(text)))
        for doc_id, text in collect_rows(mixed_df.select("doc_id", "text"))
    ] == [(1, 61)]
    _, sequences_df = run("pack", path, "--length", "64")
    packed = collect_rows(sequences_df.select("ids", "length"))
    assert len(packed) > 1 and all(
        len(ids) == 4 * length <= 4 * 64 for ids, length in packed
    )


def test_drop_toxic_removes_toxic_documents(spark, stored, run):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n))
        for n in range(300)
    ]
    labels_df = feed.make_df(
        spark, "doc_id long, toxic int", [(n, int(n % 4 == 0)) for n in range(300)]
    )
    _, filtered_df = run(
        "drop-toxic",
        stored("given", make_documents_df(spark, rows)),
        "--labels",
        stored("labels", labels_df),
    )
    assert {doc_id for (doc_id,) in collect_rows(filtered_df.select("doc_id"))} == {
        n for n in range(300) if n % 4
    }


def test_sketch_judge_hosts_and_rank_annotate_every_document(spark, stored, run):
    input_path = stored(
        "given",
        make_documents_df(spark, [(n, generate_text(n, 10 * n)) for n in range(1, 9)]),
    )
    pairs_path = stored(
        "pairs",
        feed.make_df(
            spark, "winner long, loser long", [(n + 1, n) for n in range(1, 8)]
        ),
    )
    assert (
        run("sketch", input_path, "--scale", "1")[1]
        .filter("size(sketch) = 10 * doc_id - 4")
        .count()
        == 8
    )
    _, flagged_df = run("judge-hosts", input_path, "--min-words", "25")
    assert sorted(collect_rows(flagged_df.filter("NOT kept").select("doc_id"))) == [
        (1,),
        (2,),
    ]
    _, ranked_df = run("rank", input_path, "--pairs", pairs_path, "--drop-share", "0.5")
    assert ranked_df.count() == 8 and collect_rows(
        ranked_df.filter("doc_id IN (1, 8) AND kept").select("doc_id")
    ) == [(8,)]


def test_urls_are_evaluated_as_of_fetch_time(spark, stored, run):
    captures_df = feed.make_df(
        spark,
        "url string, fetched_at timestamp",
        [("http://a.example/x", day_timestamp(n)) for n in (1, 9)],
    )
    entries_df = feed.make_df(
        spark, ENTRIES_DDL, [("a.example", "block", "spam", day_timestamp(5), None)]
    )
    _, flagged_df = run(
        "judge-urls",
        stored("captures", captures_df),
        "--entries",
        stored("entries", entries_df),
    )
    assert [row.blocked for row in flagged_df.orderBy("fetched_at").collect()] == [
        False,
        True,
    ]


def test_fails_on_existing_output_or_missing_input(spark, stored, tmp_path, capsys):
    input_path = stored("given", make_documents_df(spark, [(1, "some words")]))
    assert main(["sketch", input_path, input_path], spark) == 1
    assert (
        main(["sketch", str(tmp_path / "missing"), str(tmp_path / "new")], spark) == 1
    )
    assert capsys.readouterr().out.split() == ["FAILURE", "FAILURE"]
    assert collect_rows(spark.read.parquet(input_path).select("text")) == [
        ("some words",)
    ]


def test_encode_decode_cluster_and_trie_commands(spark, stored, run):
    encoded_path, _ = run(
        "encode", stored("texts", make_documents_df(spark, [(1, "two  words 😀")]))
    )
    assert collect_rows(run("decode", encoded_path)[1]) == [(1, "two  words 😀")]

    points_df = feed.make_df(
        spark,
        "vec_id long, embedding array<float>",
        [(1, [0, 0]), (2, [0, 2]), (3, [50, 50])],
    )
    _, clustered_df = run(
        "cluster",
        stored("points", points_df),
        "--dimensions",
        "2",
        "--scale",
        "1",
        "--clusters",
        "2",
    )
    assert sorted(collect_rows(clustered_df.select("vec_id", "distance"))) == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]

    # Synthetic conversation turns.
    turn_rows = [(conv_id, 0, "user", "a b") for conv_id in (1, 2)]
    turns_df = feed.make_df(
        spark, "conv_id int, turn int, role string, text string", turn_rows
    )
    _, nodes_df = run("trie", stored("turns", turns_df))
    assert sorted(
        collect_rows(nodes_df.select("depth", "n_convs", "saved_tokens"))
    ) == [(0, 2, 2), (1, 2, 2)]


def test_centroids_offsets_and_by_conversation_options(spark, stored, run, tmp_path):
    def write_points(name: str, rows: list[tuple]) -> str:
        return stored(
            name, feed.make_df(spark, "vec_id long, embedding array<float>", rows)
        )

    centroid_args = ["--centroids", str(tmp_path / "centroids")]
    vector_args = ["--dimensions", "2", "--scale", "2"]
    _, clustered_df = run(
        "cluster",
        write_points("old", [(1, [0, 0]), (2, [50, 50])]),
        *vector_args,
        *centroid_args,
    )
    cluster_by_id = dict(collect_rows(clustered_df.select("vec_id", "cluster")))
    _, assigned_df = run(
        "assign",
        write_points("new", [(3, [1, 0]), (4, [50, 48]), (5, [1])]),
        *centroid_args,
    )
    assert sorted(collect_rows(assigned_df)) == [
        (3, cluster_by_id[1], 4),
        (4, cluster_by_id[2], 16),
    ]

    _, encoded_df = run(
        "encode",
        stored("texts", make_documents_df(spark, [(1, "two words")])),
        "--offsets",
    )
    assert collect_rows(encoded_df.select("ends")) == [([3, 9],)]

    # Synthetic conversation turns.
    turn_rows = [(1, 0, "user", "a b"), (2, 0, "user", "a b"), (2, 1, "assistant", "c")]
    turns_df = feed.make_df(
        spark, "conv_id int, turn int, role string, text string", turn_rows
    )
    _, prefix_stats_df = run("trie", stored("turns", turns_df), "--by-conversation")
    assert sorted(collect_rows(prefix_stats_df)) == [
        (1, 1, 0, 2, False),
        (2, 2, 1, 1, True),
    ]
