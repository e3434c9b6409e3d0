"""Tests for SimHash grouping and BK-trees against brute-force pairwise comparison."""

import re
from random import Random

import numpy as np
import pytest
import xxhash

from riskframe.llm.bk_trees import (
    _shard_masks,
    build_tree,
    find_near_duplicate_links,
    search_tree,
)
from riskframe.llm.simhash import drop_near_duplicates, simhash_groups
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.test_matching import reference_connected_components

pytestmark = pytest.mark.usefixtures("spark")


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= radius
    ]


def make_clustered_fingerprints(seed, count):
    """Generate distinct fingerprints near cluster centres, drawing about a third from one cluster."""
    rng = Random(seed)
    centres = [rng.getrandbits(64) for _ in range(40)] + [0] * 20
    bit_flips = (rng.sample(range(0, 64, 3), rng.randint(0, 5)) for _ in range(count))
    return list(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = make_clustered_fingerprints(0, 400)
    queries = [value ^ 5 for value in values[:100]] + [
        values[0],
        values[0] ^ (2**64 - 1),
    ]
    nodes, slots = build_tree(np.array(values, np.uint64))
    levels = search_tree(nodes, slots, np.array(queries, np.uint64), radius)
    actual = [
        (queries[query], int(nodes[node]))
        for level in levels
        for query, node in zip(*level)
    ]
    expected = [
        (a, b) for a in queries for b in values if hamming_distance(a, b) <= radius
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("shards", [1, 2**20, 2**30])
def test_near_duplicates_share_a_shard_key_for_any_shard_count(shards):
    rng, masks = Random(0), _shard_masks(3, shards)
    assert min(hamming_distance(mask, 0) for mask in masks) >= shards.bit_length() - 1
    for _ in range(1_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**24, 0], ids=["broadcast", "shuffled"]
)
def test_splitting_shards_preserves_connected_components(max_broadcast_bytes):
    values = list(map(signed, make_clustered_fingerprints(1, 900)))
    fingerprints_df = make_df(
        "fingerprint long", ({"fingerprint": value} for value in values)
    )
    links = collect_rows(
        find_near_duplicate_links(fingerprints_df, 3, 16, max_broadcast_bytes)
    )
    assert reference_connected_components(
        values, links
    ) == reference_connected_components(
        values, reference_pairs_within_radius(values, 3)
    )


@pytest.fixture(scope="module")
def grouped_rows():
    rng = Random(1)
    originals = [random_text(rng, 400) for _ in range(6)]
    near_duplicates = [
        f"{rng.choice(originals)} {random_text(rng, rng.randint(0, 5))}"
        for _ in range(90)
    ]
    rows = [
        *make_edge_case_rows(5_000),
        (8, "ka lo"),
        (9, "KA\tLO"),
        (None, "alone"),
        *enumerate(near_duplicates, 10),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    group_ids = {}
    for group in reference_connected_components(
        fingerprints, reference_pairs_within_radius(set(fingerprints), 3)
    ):
        doc_ids = [
            doc_id
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in group and doc_id is not None
        ]
        group_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    assert len(set(group_ids.values())) < len(group_ids)
    return rows, [
        (doc_id, value, group_ids[value])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def test_simhash_groups_match_brute_force_on_near_duplicates_and_edge_cases(
    grouped_rows,
):
    rows, expected = grouped_rows
    assert collect_rows(
        simhash_groups(with_conflicting_columns(make_documents(rows)))
    ) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_group_even_with_identical_rows():
    rows = [
        (3, "a b c"),
        (2, "A b c"),
        (2, "A b c"),
        (2, "x y z"),
        (None, "x y z"),
        (None, "q"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents([*rows, (5, None), (6, "")]))
    )
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (2, "A b c"),
        (2, "x y z"),
        (5, None),
        (None, "q"),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)
