"""Link all 64-bit fingerprints within a given Hamming distance using vantage-point trees.

By the triangle inequality, two fingerprints within ``radius`` of each other have distances to any
vantage point that differ by at most ``radius``. The upper levels of a tree are Spark jobs that
split shards at the median distance, overlapping by ``radius``. The lower levels run inside a task.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotsync.llm.corpus import get_partition_count, materialize
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach, broadcast_if_small
from slotsync.workspace import Workspace

SHARD_SIZE = 1 << 16
TREE_SIZE = 1 << 19
LEAF_SIZE = 24


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    workspace: Workspace,
    shard_size: int = SHARD_SIZE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return edges ``(node, other)`` that connect near-duplicate ``fingerprint`` values.

    Every pair within ``radius`` is found, but each shard emits at most one edge per fingerprint.
    The connected components are the same as for the full set of pairs.
    """
    distinct_df, metrics = materialize(
        fingerprints.select("fingerprint").distinct(), workspace
    )
    sharded_df = with_column_exprs(
        distinct_df,
        shard=_assign_trees(get_partition_count(metrics["rows"], tree_size), radius),
    )
    split_df = _split_shards(sharded_df, radius, shard_size, workspace)
    return split_df.groupBy("shard").applyInArrow(
        lambda shard: _link_shard(radius, shard), "node long, other long"
    )


def _assign_trees(num_trees: int, radius: int) -> str:
    """Build a SQL expression that assigns a fingerprint to its trees.

    Overlap increases the row count by about 30% per level, so trees must stay shallow. Near
    duplicates match on at least one of ``radius + 1`` bit bands, so a large input is partitioned
    into a forest with one tree per band and value of that band's low bits.
    """
    num_bands = radius + 1
    if num_trees <= num_bands:
        return "explode(array(0L))"
    band_width = 64 // num_bands
    mask = (1 << min((num_trees - 1).bit_length(), band_width)) - 1
    root_exprs = (
        f"xxhash64({band}, shiftright(fingerprint, {band * band_width}) & {mask}L)"
        for band in range(num_bands)
    )
    return f"explode(array({', '.join(root_exprs)}))"


def _split_shards(
    sharded_df: DataFrame, radius: int, shard_size: int, workspace: Workspace
) -> DataFrame:
    """Split shards to fit ``shard_size``, keeping each pair within ``radius`` in a common shard."""
    distance_expr = "bit_count(fingerprint ^ xxhash64(shard))"
    completed_dfs = []
    while True:
        shard_stats_df = aggregate(
            sharded_df,
            ["shard"],
            size="count(1)",
            median=f"int(percentile({distance_expr}, 0.5))",
        )
        oversized_df, metrics = materialize(
            shard_stats_df.filter(f"size > {shard_size}").drop("size"), workspace
        )
        if not metrics["rows"]:
            return reduce(DataFrame.unionByName, completed_dfs, sharded_df)
        oversized_df = broadcast_if_small(oversized_df)
        completed_dfs.append(attach(sharded_df, oversized_df, ["shard"], "left_anti"))
        boundary_expr = f"median + {radius // 2}"
        child_shards_expr = f"""explode(array_compact(array(
            if({distance_expr} <= {boundary_expr}, xxhash64(shard, 'inner'), NULL),
            if({distance_expr} > {boundary_expr} - {radius}, xxhash64(shard, 'outer'), NULL))))"""
        split_df = select_columns(
            attach(sharded_df, oversized_df, ["shard"], "inner"),
            "fingerprint",
            shard=child_shards_expr,
        )
        sharded_df = materialize(split_df, workspace).rows


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs of points within ``radius``, one leaf at a time.

    All points traverse the tree as one batch of queries. A query visits only the branches whose
    range of distances to the vantage point is within ``radius`` of its own distance.
    """
    all_indices = np.arange(len(points))
    stack = [(all_indices, all_indices, points)]
    while stack:
        point_indices, query_indices, query_points = stack.pop()
        if len(point_indices) <= LEAF_SIZE:
            matches = np.flatnonzero(
                np.bitwise_count(points[point_indices, None] ^ query_points) <= radius
            )
            left = point_indices[matches // len(query_indices)]
            right = query_indices[matches % len(query_indices)]
            yield left[left < right], right[left < right]
            continue
        vantage_point = points[point_indices[0]]
        distances = np.bitwise_count(points[point_indices] ^ vantage_point)
        query_distances = np.bitwise_count(query_points ^ vantage_point)
        for branch in np.array_split(np.argsort(distances, kind="stable"), 2):
            min_distance, max_distance = distances[branch[[0, -1]]].tolist()
            in_range = np.flatnonzero(
                (query_distances >= min_distance - radius)
                & (query_distances <= max_distance + radius)
            )
            stack.append(
                (point_indices[branch], query_indices[in_range], query_points[in_range])
            )


def _link_shard(radius: int, shard: pa.Table) -> pa.Table:
    points = np.sort(shard["fingerprint"].to_numpy())
    roots = np.arange(len(points))
    for left, right in find_pairs_within_radius(points.view(np.uint64), radius):
        roots = _union_components(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(points)))
    return pa.table({"node": points[non_roots], "other": points[roots[non_roots]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each point's root, the smallest index in its component."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return roots
