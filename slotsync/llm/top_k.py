"""Exact top-k inner product search using term-at-a-time scoring over an inverted index."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slotsync.llm.arrays import runs
from slotsync.llm.corpus import get_partition_count
from slotsync.operators.columns import with_column_exprs, select_columns

SHARD_ROWS = 8_192
BLOCK_QUERIES = 8_192


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize embeddings to sparse vectors ``(vec_id, terms, weights)``.

    Weights are ``floor(scale * x)``, with zeros omitted. Rows whose ``embedding`` is null, or
    contains a null or non-finite component, are dropped.
    """
    valid_df = embeddings.filter(
        "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    )
    dense_df = select_columns(
        valid_df,
        "vec_id",
        dense=f"transform(embedding, x -> floor({scale} * double(x)))",
    )
    return select_columns(
        dense_df,
        "vec_id",
        terms="array_compact(transform(dense, (weight, term) -> if(weight <> 0, term, NULL)))",
        weights="array_remove(dense, 0L)",
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs are sparse integer vectors ``(vec_id, terms, weights)``. Each query block is
    cogrouped with each candidate shard to compute a local top ``k`` in one task, and the results
    are then merged per query. Neither side is broadcast.

    Ties are broken by the smaller id. A candidate with no terms in common scores 0, and scores wrap
    on 64-bit overflow. A query never matches its own id. Rows with a null in any of the three
    columns are dropped. Duplicate candidates are retained, duplicate queries are removed, and
    different vectors with the same query id are ranked separately. Other columns are ignored. If
    either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        select_columns(df, "terms", "weights", vec_id="bigint(vec_id)").dropna()
        for df in (queries, candidates)
    )
    num_blocks = get_partition_count(queries.count(), block_queries)
    num_shards = get_partition_count(candidates.count(), shard_rows)
    row_hash_expr = "xxhash64(vec_id, terms, weights)"
    query_blocks_df = with_column_exprs(
        queries.distinct(),
        query_key=row_hash_expr,
        block=f"pmod({row_hash_expr}, {num_blocks})",
        shard=f"explode(sequence(0L, {num_shards - 1}))",
    )
    candidate_shards_df = with_column_exprs(
        candidates,
        block=f"explode(sequence(0L, {num_blocks - 1}))",
        shard=f"pmod({row_hash_expr}, {num_shards})",
    )
    cogrouped = query_blocks_df.groupBy("block", "shard").cogroup(
        candidate_shards_df.groupBy("block", "shard")
    )
    local_top_k_df = cogrouped.applyInArrow(
        partial(_search_shard, k),
        "query_id long, query_key long, vec_id long, score long",
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id, query_key ORDER BY score DESC, vec_id)"
    top_k_df = with_column_exprs(local_top_k_df, rank=rank_expr).filter(f"rank <= {k}")
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _search_shard(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    postings = _build_inverted_index(shard)
    result_counts = []
    result_ids = [ids[:0]]
    result_scores = [ids[:0]]
    for query in queries.to_pylist():
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(query["terms"], query["weights"]):
            if term in postings:
                row_indices, weights = postings[term]
                np.add.at(scores, row_indices, weight * weights)
        top_indices = _select_top_k_rows(
            scores, np.flatnonzero(ids != query["vec_id"]), k
        )
        result_counts.append(len(top_indices))
        result_ids.append(ids[top_indices])
        result_scores.append(scores[top_indices])
    query_indices = np.repeat(
        np.arange(len(queries)), np.array(result_counts, np.int64)
    )
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_indices),
            "query_key": queries["query_key"].take(query_indices),
            "vec_id": np.concatenate(result_ids),
            "score": np.concatenate(result_scores),
        }
    )


def _build_inverted_index(shard: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    row_indices = np.repeat(
        np.arange(len(shard)), pc.list_value_length(shard["terms"]).to_numpy()
    )
    terms = pc.list_flatten(shard["terms"]).to_numpy()
    weights = pc.list_flatten(shard["weights"]).to_numpy().astype(np.int64)
    order = np.argsort(terms, kind="stable")
    return {
        term: (row_indices[order[run]], weights[order[run]])
        for term, run in runs(terms[order])
    }


def _select_top_k_rows(
    scores: np.ndarray, row_indices: np.ndarray, k: int
) -> np.ndarray:
    """Return the ``k`` highest-scoring ``row_indices``, preferring earlier rows on ties."""
    if len(row_indices) <= k:
        return row_indices
    row_scores = scores[row_indices]
    kth_score = np.partition(row_scores, -k)[-k]
    return np.concatenate(
        [row_indices[row_scores > kth_score], row_indices[row_scores == kth_score]]
    )[:k]
