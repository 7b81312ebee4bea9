import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from broadsheet.llm import simhash
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.plans import get_initial_plan


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


@pytest.mark.parametrize("max_distance", [1, 2, 3, 4])
def test_edges_yield_same_components_as_all_pairs(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = {0, -1, to_signed_int64(1 << 63)}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(2, 3)):
            fingerprints.add(to_signed_int64(value))
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
            )
    edges = collect_rows(
        simhash.find_near_duplicate_edges(
            feed.make_df(spark, "fingerprint long", [(v,) for v in fingerprints]),
            max_distance,
        )
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if hamming_distance(a, b) <= max_distance
    ]
    assert set(edges) <= set(similar_pairs) and connected_components(
        fingerprints, edges
    ) == connected_components(fingerprints, similar_pairs)


def test_variants_are_shuffled_once_per_join_side(spark):
    plan = get_initial_plan(
        simhash.find_near_duplicate_edges(
            feed.make_df(spark, "fingerprint long", [(1,), (2,)])
        )
    )
    assert (
        plan.count("REPARTITION_BY_NUM") == 2 and "hashpartitioning(variant" not in plan
    )


@pytest.fixture(scope="module")
def rows():
    long_text = generate_text(1, 1_500)
    near_duplicates = [(n, f"{long_text} extra {n}") for n in range(10, 25)]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        *(
            (n, generate_text(2).upper() if n % 2 else generate_text(2))
            for n in range(100, 160)
        ),
    ]


def expected_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= 3
        ],
    )
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, v in doc_fingerprints
                    if v in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def test_groups_match_brute_force(spark, rows):
    expected = expected_groups(rows)
    assert len({value for _, value, group_id in expected if group_id == 10}) > 1
    assert sorted_rows(
        simhash.group_near_duplicates(make_documents_df(spark, rows))
    ) == sorted_rows(expected)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, rows):
    input_df = make_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(
        list({(group_id,) for *_, group_id in expected_groups(rows)})
    )


def test_empty_input(spark):
    assert simhash.group_near_duplicates(make_documents_df(spark, [])).count() == 0
