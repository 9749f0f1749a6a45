"""Tests for exact top-k search."""

import random
from math import floor, inf, isfinite, nan

import pyarrow as pa
import pytest

from slotsync.llm.top_k import quantize_embeddings, top_k
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_conflicting_columns


def make_sparse_df(spark, rows):
    table = pa.table(
        {
            "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
            "embedding": pa.array(
                [vector for _, vector in rows], pa.list_(pa.float32())
            ),
        }
    )
    return quantize_embeddings(
        with_conflicting_columns(spark.createDataFrame(table)), scale=4
    )


@pytest.mark.parametrize(("k", "shard_rows"), [(3, 16), (100, 1_000)])
def test_search_matches_brute_force_with_ties_and_edge_cases(spark, k, shard_rows):
    rng = random.Random(1)
    rows = [
        (n, tuple(rng.choices([0, 0, 0.125, -0.125, 1, -2], k=5)))
        for n in range(-5, 45)
    ]
    rows += [(50, None), (51, (1, None)), (52, (nan,)), (53, (-inf, 1)), (None, (9, 9))]
    rows += [
        (55, ()),
        (60, (2.0**27, *[1] * 9)),
        (65, (2.0**27 + 16,)),
        rows[0],
        rows[1],
    ]
    valid_rows = [
        (vec_id, tuple(floor(4 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and isfinite(x) for x in vector)
    ]
    expected = []
    for query_id, query in {row for row in valid_rows if row[0] % 5 == 0}:
        candidates = (row for row in valid_rows if row[0] != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        expected += [
            (query_id, n + 1, match_id, -neg_score)
            for n, (neg_score, match_id) in enumerate(ranked[:k])
        ]

    vectors_df = with_conflicting_columns(make_sparse_df(spark, rows))
    actual_df = top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, shard_rows, block_queries=2
    )
    assert_same_rows(actual_df.collect(), expected)


def test_returns_no_rows_without_queries_or_eligible_candidates(spark):
    single_row_df = make_sparse_df(spark, [(1, [1.0])])
    empty_df = make_sparse_df(spark, [])
    for queries, candidates in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k(queries, candidates, 3).collect() == []
