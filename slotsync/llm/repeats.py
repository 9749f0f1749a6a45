"""Prefilter a corpus to candidate duplicate fragments and map matches back to documents.

A text is a sequence of symbols (bytes or words), and a window is a fixed number of them. A window's
*anchor* is the minimum hash of its shorter n-grams (Schleimer et al., "Winnowing", 2003). Identical
windows have the same anchor, so a window whose anchor occurs in no other document cannot be a
duplicate. This prunes most text at a fraction of the cost of indexing it, with no false negatives.

Each remaining window gets a *route*: the cell of the corpus where its anchor first occurs.
Identical windows share a route, as do adjacent windows of a duplicated passage. A *fragment* is a
run of windows with the same route. Copies of a passage are therefore split at the same boundaries
and searched only once.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slotsync.llm.arrays import (
    build_binary_column,
    flatten_bytes,
    mix,
    hash_byte_ranges,
    find_run_bounds,
    stable_argsort,
    find_word_ranges,
)
from slotsync.llm.corpus import (
    DOCUMENT_KEYS,
    TEXT_KEY,
    extend,
    get_partition_count,
    materialize,
    join_document_results,
)
from slotsync.llm.spans import EMPTY_SPANS, merge_spans
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach
from slotsync.workspace import Workspace

BLOCK_BYTES = 4 << 20
BLOCKS_PER_BUCKET = 4
WINDOWS_PER_STEP = 1 << 15


class WindowConfig(NamedTuple):
    """Settings for windows of ``length`` words or bytes, routed by cells of ``cell`` symbols."""

    length: int
    of_words: bool
    cell: int


SearchFunction = Callable[[DataFrame, int, Workspace], DataFrame]
"""A function that finds the first occurrence of each window.

Takes the distinct fragments ``(fragment, route, first_doc, content)``, their total size in bytes
and a workspace. Returns ``(fragment, first, last, first_doc)``, where ``first_doc`` is the smallest
id of any document containing the fragment's windows ``first`` to ``last``.
"""


def with_repeated_spans(
    docs: DataFrame,
    windows: WindowConfig,
    search_fn: SearchFunction,
    workspace: Workspace,
    block_bytes: int,
) -> DataFrame:
    """Add ``removed``: spans covered by windows that also occur in a document with a smaller id."""
    if windows.length < 2:
        raise ValueError("A window must be at least two symbols long")
    with Workspace(docs.sparkSession, "repeats") as scratch:
        occurrences = materialize(
            _locate_fragments(docs, windows, block_bytes), scratch
        ).rows
        deduplicated = aggregate(
            occurrences, ["digest", "route", "content"], first_doc="min(doc_id)"
        )
        with_ids = with_column_exprs(
            deduplicated, fragment="monotonically_increasing_id()"
        )
        fragments, metrics = materialize(
            with_ids, scratch, size="coalesce(sum(length(content)), 0)"
        )

        matches = search_fn(fragments.drop("digest"), metrics["size"], scratch)
        fragment_ranges = aggregate(
            matches,
            ["fragment"],
            ranges="sort_array(collect_list(struct(first, last, first_doc)))",
        )
        origins = select_columns(
            fragment_ranges, "fragment", origins=_merge_adjacent_ranges("ranges")
        )
        origins_by_digest = origins.join(
            fragments.select("fragment", "digest"), "fragment"
        )
        with_origins = attach(
            occurrences.drop("content"),
            origins_by_digest.drop("fragment"),
            ["digest"],
            "inner",
        )
        duplicate_spans_expr = f"""transform(filter(origins, origin -> origin.first_doc < doc_id),
            origin -> named_struct(
                'start', start + origin.first, 'end', start + origin.last + {windows.length}))"""
        spans = select_columns(
            with_origins, *DOCUMENT_KEYS, spans=merge_spans(duplicate_spans_expr)
        )
        doc_spans = aggregate(
            spans, DOCUMENT_KEYS, spans="sort_array(flatten(collect_list(spans)))"
        )
        results = materialize(
            select_columns(doc_spans, *DOCUMENT_KEYS, removed=merge_spans("spans")),
            workspace,
        ).rows
    # The results grow with the corpus, so use a sort-merge join regardless of input size.
    joined = join_document_results(docs, results.hint("merge"))
    return extend(joined, removed=f"coalesce(removed, {EMPTY_SPANS})")


def _merge_adjacent_ranges(ranges: str) -> str:
    """Build SQL to merge a fragment's consecutive ranges that have the same ``first_doc``."""

    def filter_boundaries(offset: str) -> str:
        adjacent_doc = f"get({ranges}, i {offset}).first_doc"
        return f"filter({ranges}, (part, i) -> NOT part.first_doc <=> {adjacent_doc})"

    return f"""zip_with({filter_boundaries("- 1")}, {filter_boundaries("+ 1")}, (opening, closing) -> named_struct(
        'first', opening.first, 'last', closing.last, 'first_doc', opening.first_doc))"""


def _locate_fragments(
    docs: DataFrame, windows: WindowConfig, block_bytes: int
) -> DataFrame:
    """Return ``(doc_id, text_key, start, route, content, digest)`` for each fragment occurrence.

    Documents are hash-partitioned into blocks. Each block sends its distinct anchors to their
    buckets in packed arrays, so even an anchor found in most documents costs one entry per block.
    """
    texts = select_columns(
        docs, doc_id="bigint(doc_id)", text_key=TEXT_KEY, content="binary(text)"
    ).filter(f"doc_id IS NOT NULL AND length(content) >= {windows.length}")
    total_bytes = aggregate(texts, [], size="sum(length(content))").first().size
    num_blocks = get_partition_count(total_bytes, block_bytes)
    buckets = get_partition_count(num_blocks, BLOCKS_PER_BUCKET)
    with_block_ids = with_column_exprs(
        texts, block=f"pmod(xxhash64(doc_id, text_key), {num_blocks})"
    )
    blocks = with_block_ids.repartition("block")

    reports = blocks.groupBy("block").applyInArrow(
        lambda block: _summarize_anchors(windows, buckets, block),
        "bucket long, sender long, entries binary",
    )
    replies = reports.groupBy("bucket").applyInArrow(
        _route_shared_anchors, "receiver long, anchors binary, routes binary"
    )
    cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("receiver"))
    occurrences = cogrouped.applyInArrow(
        partial(_extract_fragments, windows, buckets),
        "doc_id long, text_key long, start int, route long, content binary",
    )
    return with_column_exprs(occurrences, digest="unhex(sha2(content, 256))")


class _Block:
    """A block's documents in deterministic order, with the runs of windows that share an anchor.

    An anchor stores its bucket in the high 32 bits and additional hash bits in the low 32.
    """

    def __init__(self, docs: pa.Table, windows: WindowConfig, buckets: int) -> None:
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
        self.data, self.doc_bounds = flatten_bytes(self.docs["content"])
        self.words = (
            find_word_ranges(self.data, self.doc_bounds) if windows.of_words else None
        )
        symbols = self.data
        if self.words:
            symbols = hash_byte_ranges(self.data, *self.words)
            self.doc_bounds = np.searchsorted(self.words[0], self.doc_bounds)

        self.starts, self.ends, hashes = _find_anchor_runs(
            symbols, self.doc_bounds, windows.length
        )
        hashes = mix(hashes)
        self.anchors = ((hashes >> 32) % buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )
        runs_per_doc = np.diff(np.searchsorted(self.starts, self.doc_bounds))
        self.rows = np.repeat(np.arange(len(self.docs)), runs_per_doc)

    def contents(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes for each of the given symbol ranges."""
        if self.words:
            starts, ends = self.words[0][starts], self.words[1][ends - 1]
        slices = [self.data[start:end].tobytes() for start, end in zip(starts, ends)]
        return pa.array(slices, pa.binary())


def _find_anchor_runs(
    symbols: np.ndarray, doc_bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start window, exclusive end window and anchor hash of each run."""
    doc_lengths = np.diff(doc_bounds)
    window_counts = np.maximum(doc_lengths - length + 1, 0)
    mask_run_lengths = np.column_stack(
        [window_counts, doc_lengths - window_counts]
    ).ravel()
    is_valid_start = np.repeat(
        np.tile([True, False], len(doc_lengths)), mask_run_lengths
    )

    ngram_size = length // 2
    starts = [doc_bounds[:0]]
    ends = [doc_bounds[:0]]
    hashes = [np.empty(0, np.uint64)]
    for offset in range(0, len(symbols) - length + 1, WINDOWS_PER_STEP):
        values = symbols[offset : offset + WINDOWS_PER_STEP + length - 1].astype(
            np.uint64
        )
        ngram_hashes = _sliding_reduce(values, ngram_size, _chain_hashes) * np.uint64(
            0x9E3779B97F4A7C15
        )
        min_hashes = _sliding_reduce(
            ngram_hashes,
            length - ngram_size + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        min_hashes = (min_hashes | 1) * is_valid_start[
            offset : offset + len(min_hashes)
        ]
        bounds = find_run_bounds(min_hashes)
        valid_runs = np.flatnonzero(min_hashes[bounds[:-1]])
        starts.append(offset + bounds[valid_runs])
        ends.append(offset + bounds[valid_runs + 1])
        hashes.append(min_hashes[bounds[valid_runs]])
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered range at each step."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:], reach)
        reach += step
    return values


def _chain_hashes(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    combined = left * np.uint64(pow(0xD1342543DE82EF95, reach, 1 << 64))
    combined += right
    return combined


def _summarize_anchors(windows: WindowConfig, buckets: int, docs: pa.Table) -> pa.Table:
    """Pack one entry per anchor: its low 32 bits, first cell and whether it is in multiple rows."""
    block = _Block(docs, windows, buckets)
    order = stable_argsort(block.anchors)
    group_bounds = find_run_bounds(block.anchors[order])
    first = order[group_bounds[:-1]]
    last = order[group_bounds[1:] - 1]
    anchors = block.anchors[first]
    is_shared = block.rows[first] != block.rows[last]
    entries = anchors << 32 | block.starts[first] // windows.cell << 1 | is_shared
    bucket_bounds = find_run_bounds(anchors >> 32)
    return pa.table(
        {
            "bucket": anchors[bucket_bounds[:-1]] >> 32,
            "sender": np.full(len(bucket_bounds) - 1, docs["block"][0].as_py()),
            "entries": build_binary_column(entries, bucket_bounds),
        }
    )


def _route_shared_anchors(reports: pa.Table) -> pa.Table:
    """Return each block's anchors that occur in multiple documents, along with their routes."""
    reports = reports.sort_by("sender")
    data, offsets = flatten_bytes(reports["entries"])
    entries = data.view(np.int64)
    senders = np.repeat(
        reports["sender"].to_numpy(), np.diff(offsets) // entries.itemsize
    )
    anchor_hashes = entries >> 32 & 0xFFFFFFFF
    order = stable_argsort(anchor_hashes)
    group_bounds = find_run_bounds(anchor_hashes[order])
    first = order[group_bounds[:-1]]
    group_sizes = np.diff(group_bounds)
    is_shared = (group_sizes > 1) | (entries[first] & 1 == 1)
    first_cells = senders[first] << 31 | (entries[first] & 0xFFFFFFFF) >> 1

    routes = np.empty(len(entries), np.int64)
    routes[order] = np.repeat(np.where(is_shared, first_cells, -1), group_sizes)
    shared_idx = np.flatnonzero(routes >= 0)
    sender_bounds = find_run_bounds(senders[shared_idx])
    return pa.table(
        {
            "receiver": senders[shared_idx[sender_bounds[:-1]]],
            "anchors": build_binary_column(
                reports["bucket"][0].as_py() << 32 | anchor_hashes[shared_idx],
                sender_bounds,
            ),
            "routes": build_binary_column(routes[shared_idx], sender_bounds),
        }
    )


def _extract_fragments(
    windows: WindowConfig, buckets: int, docs: pa.Table, replies: pa.Table
) -> pa.Table:
    block = _Block(docs, windows, buckets)
    anchors = flatten_bytes(replies["anchors"])[0].view(np.int64)
    routes = flatten_bytes(replies["routes"])[0].view(np.int64)
    route_idx = pc.index_in(block.anchors, pa.array(anchors)).fill_null(-1).to_numpy()
    shared_idx = np.flatnonzero(route_idx >= 0)
    starts = block.starts[shared_idx]
    ends = block.ends[shared_idx]
    routes = routes[route_idx[shared_idx]]

    # Merge contiguous runs with the same route, up to a bounded length.
    cumulative_gaps = starts - np.cumsum(ends - starts) + (ends - starts)
    merged_bounds = find_run_bounds(routes, cumulative_gaps)
    run_offsets = starts - np.repeat(starts[merged_bounds[:-1]], np.diff(merged_bounds))
    fragment_bounds = find_run_bounds(
        routes, cumulative_gaps, run_offsets // WINDOWS_PER_STEP
    )
    first = fragment_bounds[:-1]
    last = fragment_bounds[1:] - 1
    doc_idx = block.rows[shared_idx[first]]
    return pa.table(
        {
            "doc_id": block.docs["doc_id"].take(doc_idx),
            "text_key": block.docs["text_key"].take(doc_idx),
            "start": (starts[first] - block.doc_bounds[doc_idx]).astype(np.int32),
            "route": routes[first],
            "content": block.contents(starts[first], ends[last] + windows.length - 1),
        }
    )
