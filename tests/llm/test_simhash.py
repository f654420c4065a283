"""Tests for SimHash near-duplicate grouping against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from barflow.llm.bk_trees import BKForest, build_trees, hamming_distance
from barflow.llm.simhash import (
    choose_key_blocks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
    build_shard_masks,
)
from tests.llm.corpus import (
    collect_dicts,
    frame,
    has_clashing_columns,
    make_edge_case_documents,
    make_sentence,
    with_clashing_columns,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def reference_close_pairs(values):
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def make_clustered_fingerprints(count):
    rng, values = random.Random(1), set()
    while len(values) < count:
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 10, 60])):
            for bit in rng.sample(range(rng.choice([16, 64])), rng.randint(1, 6)):
                value ^= 1 << bit
            values.add(value)
    return np.array(sorted(values), np.uint64).view(np.int64)


def test_bk_tree_has_one_child_per_distance_and_finds_all_close_pairs():
    values = make_clustered_fingerprints(400)
    sizes = np.array([len(values)])
    edges = build_trees(values, sizes)

    queries, matches = BKForest(values, edges, sizes).search(
        values, np.zeros(len(values), int), 4
    )

    assert len(set(edges)) == len(values)
    assert (edges % 65 == hamming_distance(values, values[edges // 65])).all()
    pairs = {
        frozenset(pair)
        for pair in zip(queries.tolist(), matches.tolist())
        if len(set(pair)) > 1
    }
    assert pairs == set(map(frozenset, reference_close_pairs(values.tolist())))


@pytest.mark.parametrize(
    ("radius", "key_blocks"), [(0, 1), (3, 3), (4, 1), (4, 4), (9, 2)]
)
def test_close_fingerprints_share_a_shard_at_any_granularity(radius, key_blocks):
    rng = random.Random(2)
    masks = build_shard_masks(radius, key_blocks)

    bit_diffs = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(2000)
    ]

    assert all(any(not diff & mask for mask in masks) for diff in bit_diffs)


@pytest.mark.parametrize("fingerprints", [0, 10**3, 10**6, 10**8, 10**10, 10**12])
def test_random_shard_collisions_are_bounded_at_any_scale(fingerprints):
    masks = build_shard_masks(4, choose_key_blocks(4, fingerprints))

    expected_collisions = [
        fingerprints / 2 ** (mask % 2**64).bit_count() for mask in masks
    ]

    assert len(masks) <= 126 and max(expected_collisions) < 300


@pytest.mark.parametrize(
    ("broadcast_bytes", "key_blocks"), [(0, None), (0, 2), (1 << 20, 2), (1 << 20, 3)]
)
def test_connected_components_match_brute_force_when_shards_are_split(
    spark, broadcast_bytes, key_blocks
):
    values = make_clustered_fingerprints(500).tolist()
    df = spark.createDataFrame(zip(values), "fingerprint long")

    edges_df = find_hamming_edges(
        df, tree_size=4, broadcast_bytes=broadcast_bytes, key_blocks=key_blocks
    )

    assert reference_components(values, edges_df.collect()) == reference_components(
        values, reference_close_pairs(values)
    )


@pytest.fixture(scope="module")
def documents():
    words = make_sentence("original", 1500).split()
    edited = [
        " ".join(words[:i] + ["other"] + words[i + 1 :]) for i in range(0, 1500, 100)
    ]
    texts = [*edited, edited[0].upper(), "É b", "é b", "a  b\tc", "A B C"]
    texts += [make_sentence(seed, 40) for seed in range(30)]
    return [*enumerate(texts, -3), *make_edge_case_documents(), (None, edited[1])]


def test_near_duplicate_groups_match_brute_force(spark, documents):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in documents]
    groups = reference_components(
        values := [fp for _, fp in fingerprints], reference_close_pairs(values)
    )
    with_ids = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]

    result = find_near_duplicate_groups(
        with_clashing_columns(frame(spark, documents))
    ).collect()

    expected = [
        (
            doc_id,
            fp,
            min(
                (other_id for other_id, other_fp in with_ids if other_fp in groups[fp]),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]
    actual_unsigned = [
        (doc_id, fp % 2**64, min_doc_id) for doc_id, fp, min_doc_id in result
    ]
    assert sorted(actual_unsigned, key=str) == sorted(expected, key=str)
    assert max(map(len, groups.values())) > 3


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = make_sentence("copied", 50)
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (None, text),
        (7, None),
        (8, ""),
        (9, "alone"),
    ]

    result = collect_dicts(
        drop_near_duplicates(with_clashing_columns(frame(spark, rows)))
    )

    assert sorted(row["doc_id"] for row in result) == [3, 7, 9]
    assert all(map(has_clashing_columns, result))
