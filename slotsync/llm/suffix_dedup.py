"""Deduplicate repeated byte strings using suffix arrays over shards of the corpus."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotsync.llm.arrays import (
    flatten_bytes,
    positions_within_segments,
    find_run_bounds,
)
from slotsync.llm.burrows_wheeler import (
    BurrowsWheelerTransform,
    build_lcp_array,
    build_suffix_array,
)
from slotsync.llm.corpus import TEXT, extend, get_partition_count, materialize
from slotsync.llm.repeats import BLOCK_BYTES, WindowConfig, with_repeated_spans
from slotsync.llm.spans import bytes_outside_spans
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach, broadcast_if_small
from slotsync.workspace import Workspace

CELL_BYTES = 256
SHARD_BYTES = 1 << 18
MAX_SHARDS_PER_ROUTE = 7
SEPARATOR = 256


def remove_repeated_bytes(
    docs: DataFrame,
    workspace: Workspace,
    min_length: int = 50,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the ``removed`` byte spans and the ``kept`` bytes of the UTF-8 text to each row.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs in a
    document with a smaller ``doc_id``. Substrings are compared on the original input and never span
    documents. A removal may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Existing ``removed`` and ``kept`` columns
    are overwritten. Empty input returns an empty DataFrame.
    """
    window_config = WindowConfig(min_length, of_words=False, cell=CELL_BYTES)
    search_fn = partial(_search_shards, min_length, shard_bytes)
    spans_df = with_repeated_spans(
        docs, window_config, search_fn, workspace, block_bytes
    )
    return extend(
        spans_df, kept=f"binary(concat_ws('', {bytes_outside_spans('removed', TEXT)}))"
    )


def _search_shards(
    length: int, shard_bytes: int, fragments: DataFrame, size: int, workspace: Workspace
) -> DataFrame:
    """Shard fragments by ``route`` and search each shard. Large routes get a dedicated shard."""
    route_sizes_df = aggregate(fragments, ["route"], route_size="sum(length(content))")
    large_routes_df, metrics = materialize(
        route_sizes_df.filter(f"route_size > {shard_bytes // 2}"),
        workspace,
        most="max(route_size)",
    )
    sharded_df = with_column_exprs(
        attach(fragments, broadcast_if_small(large_routes_df), ["route"]),
        shard=f"nvl2(route_size, ~route, pmod(xxhash64(route), {get_partition_count(size, shard_bytes)}))",
    )
    max_route_bytes = MAX_SHARDS_PER_ROUTE * shard_bytes
    shards = sharded_df.filter(f"coalesce(route_size, 0) <= {max_route_bytes}").groupBy(
        "shard"
    )
    matched_df = shards.applyInArrow(
        lambda shard: _find_first_occurrences(length, shard),
        "fragment long, first int, last int, first_doc long",
    )
    if (metrics["most"] or 0) <= max_route_bytes:
        return matched_df
    return matched_df.unionByName(
        _match_windows(sharded_df.filter(f"route_size > {max_route_bytes}"), length)
    )


def _match_windows(fragments: DataFrame, length: int) -> DataFrame:
    """Explode windows and join on content, as an exact fallback for routes too big for one task."""
    positions_df = with_column_exprs(
        fragments, first=f"explode(sequence(0, length(content) - {length}))"
    )
    windows_df = with_column_exprs(
        positions_df, content=f"substring(content, first + 1, {length})"
    )
    first_docs_df = aggregate(windows_df, ["content"], first_doc="min(first_doc)")
    matched_df = attach(
        windows_df.select("fragment", "first", "content"),
        first_docs_df,
        ["content"],
        "inner",
    )
    return select_columns(matched_df, "fragment", "first", "first_doc", last="first")


def _find_first_occurrences(length: int, shard: pa.Table) -> pa.Table:
    """For each window in the shard, find the smallest document id among identical windows."""
    data, offsets = flatten_bytes(shard["content"])
    sizes = np.diff(offsets) + 1
    text = np.insert(data.astype(np.uint16), offsets[1:], SEPARATOR)
    suffix_array = build_suffix_array(text, length)
    lcp = build_lcp_array(BurrowsWheelerTransform(text, suffix_array), length)

    group_starts = np.flatnonzero(lcp < length)
    doc_ids = np.repeat(shard["first_doc"].to_numpy(), sizes)
    min_doc_ids = np.minimum.reduceat(doc_ids[suffix_array], group_starts)
    doc_ids[suffix_array] = np.repeat(
        min_doc_ids, np.diff(group_starts, append=len(text))
    )

    row_indices = np.repeat(np.arange(len(shard)), sizes - length)
    positions = positions_within_segments(sizes - length)
    doc_ids = doc_ids[offsets[row_indices] + row_indices + positions]
    run_bounds = find_run_bounds(row_indices, doc_ids)
    return pa.table(
        {
            "fragment": shard["fragment"].take(row_indices[run_bounds[:-1]]),
            "first": positions[run_bounds[:-1]].astype(np.int32),
            "last": positions[run_bounds[1:] - 1].astype(np.int32),
            "first_doc": doc_ids[run_bounds[:-1]],
        }
    )
