"""Tests for byte-level and word-level substring deduplication."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotsync.llm.burrows_wheeler import (
    BurrowsWheelerTransform,
    build_lcp_array,
    build_suffix_array,
)
from slotsync.llm.substring_dedup import find_junction_positions, remove_repeated_words
from slotsync.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import make_corpus, make_edge_case_docs, random_text
from tests.rows import values


def make_overlapping_docs(separator):
    """Generate documents from a small alphabet so short n-grams often repeat, overlap and branch."""
    rng = random.Random(3)
    return [
        (rng.randrange(60), separator.join(rng.choices("abé", k=rng.randrange(80))))
        for _ in range(80)
    ]


def make_boundary_docs():
    """Return edge-case documents, long repeats, and matches at, just below and across the limits."""
    letters = "".join(random.Random(4).choices("abcdefghij", k=100))
    tokens = [f"w{i}" for i in range(100)]
    return [
        *make_edge_case_docs(),
        (2**62 + 1, random_text(9, 20_000)),
        (30, "z" * 70_000),
        (31, "z" * 70_001),
        *enumerate(
            [letters, letters[:50], letters[50:99], letters[:25], letters[25:50]], 40
        ),
        *enumerate(map(" ".join, [tokens, tokens[:50], tokens[50:99], tokens * 2]), 50),
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 255, 256]), min_size=1, max_size=60),
    st.integers(1, 12),
)
def test_lcp_array_matches_brute_force_up_to_limit(symbols, limit):
    text = np.array(symbols, np.uint16)
    suffix_array = build_suffix_array(text, limit)
    rows = [(symbols * (limit + 1))[start : start + limit] for start in suffix_array]
    assert rows == sorted(rows)
    lcp = build_lcp_array(BurrowsWheelerTransform(text, suffix_array), limit)
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(rows, rows[1:])),
    ]


@pytest.mark.parametrize(
    ("docs", "length", "sizes"),
    [
        (make_boundary_docs(), 50, {}),
        (make_overlapping_docs(""), 9, {"shard_bytes": 200, "block_bytes": 300}),
        ([], 50, {}),
    ],
    ids=["edges", "many blocks and crowded routes", "empty"],
)
def test_repeated_bytes_match_brute_force(spark, workspace, docs, length, sizes):
    rows = remove_repeated_bytes(
        make_corpus(spark, docs), workspace, length, **sizes
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.removed)), row.kept) for row in rows]
    assert_same_rows(actual, plain.without_repeated_bytes(docs, length))


@pytest.mark.parametrize(
    ("docs", "length", "block_bytes"),
    [
        (make_boundary_docs(), 50, 100_000),
        (make_overlapping_docs(" "), 7, 500),
        ([], 50, 500),
    ],
    ids=["edges", "many blocks", "empty"],
)
def test_repeated_words_match_brute_force(spark, workspace, docs, length, block_bytes):
    rows = remove_repeated_words(
        make_corpus(spark, docs), workspace, length, block_bytes
    ).collect()
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.removed)), *row.kept) for row in rows],
        [
            (doc_id, spans, " ".join(remaining_words), len(remaining_words))
            for doc_id, spans, remaining_words in plain.without_repeated_words(
                docs, length
            )
        ],
    )


def test_shared_substring_compacts_to_single_path(spark, workspace):
    fragments_df = spark.sql(
        """SELECT fragment, split(text, ' ') AS tokens
        FROM VALUES (1, 'a b P Q R S T c'), (2, 'x P Q R S T y z') AS sources(fragment, text)"""
    )
    assert values(find_junction_positions(fragments_df, 3, workspace)) == [
        (1, [0, 2, 5, 6]),
        (2, [0, 1, 4, 6]),
    ]
