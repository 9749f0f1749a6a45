"""Tests for SimHash fingerprints and vantage-point tree search."""

import random

import numpy as np
import pytest

from slotsync.llm.simhash import deduplicate_by_group, find_near_duplicate_groups
from slotsync.llm.vantage_tree import (
    find_near_duplicate_edges,
    find_pairs_within_radius,
)
from slotsync.operators.graph import connected_components
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import make_corpus, make_edge_case_docs, random_text
from tests.rows import make_df, values


def make_fingerprint_chains():
    """Generate distinct fingerprints in short chains, with a Hamming distance of 1-4 per step."""
    rng, points = random.Random(2), set()
    for _ in range(300):
        point = rng.getrandbits(64)
        for _ in range(4):
            points.add(point)
            point ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4]))
            )
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize("radius", [0, 3, 8])
@pytest.mark.parametrize(
    "points", [make_fingerprint_chains(), np.arange(256, dtype=np.uint64)]
)
def test_pruned_search_finds_all_pairs_within_radius(points, radius):
    actual = [
        pair
        for left, right in find_pairs_within_radius(points, radius)
        for pair in zip(left, right)
    ]
    within_radius = np.bitwise_count(points[:, None] ^ points) <= radius
    assert sorted(actual) == list(zip(*np.nonzero(np.triu(within_radius, 1))))


@pytest.mark.parametrize(
    ("radius", "sizes"), [(3, {"shard_size": 400}), (2, {"tree_size": 100})]
)
def test_overlapping_shards_and_forests_preserve_components(
    spark, workspace, radius, sizes
):
    points = np.sort(make_fingerprint_chains().view(np.int64))
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(points.tolist() * 2))
    components_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, radius, workspace, **sizes),
        workspace,
    )
    expected_roots = points[plain.cluster_fingerprints(points.view(np.uint64), radius)]
    assert values(components_df) == [
        pair for pair in zip(points, expected_roots) if pair[0] != pair[1]
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [
            *make_edge_case_docs(),
            (20, random_text(9, 60_000).upper().replace("É", "é").replace("Ü", "ü")),
        ],
        [],
    ],
    ids=["odd", "empty"],
)
def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(
    spark, workspace, rows
):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [plain.simhash(text) for _, text in rows]
    root_indices = plain.cluster_fingerprints(fingerprints, 3)
    docs = make_corpus(spark, rows)
    groups_df = find_near_duplicate_groups(docs, workspace)
    assert_same_rows(
        [
            (row.doc_id, row.fingerprint % 2**64, row.component_id)
            for row in groups_df.collect()
        ],
        [
            (row[0], fingerprint, rows[root][0])
            for row, fingerprint, root in zip(rows, fingerprints, root_indices)
        ],
    )
    deduplicated_df = deduplicate_by_group(docs, groups_df)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [rows[i] for i in set(root_indices)],
    )
