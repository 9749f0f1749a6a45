"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split, and each piece is assigned to the fullest sequence that can still fit it.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotsync.llm.arrays import (
    build_binary_column,
    lengths_to_offsets,
    positions_within_segments,
    iter_text_slices,
)
from slotsync.llm.corpus import (
    TEXT,
    get_partition_count,
    materialize,
    repartition_if_small,
)
from slotsync.llm.tokens import WordwiseTokenizer
from slotsync.operators.columns import with_column_exprs, select_columns
from slotsync.workspace import Workspace

SHARD_PIECES = 1 << 17
SLICE_BYTES = 16 << 20

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class OpenBins:
    """Partially filled bins, indexed by a segment tree over their remaining capacities.

    Leaf ``r`` holds ``r`` if some bin has exactly that remaining capacity, otherwise 0. Each
    internal node holds the maximum of its two children.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins_with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fit bin, or a new one, and return the bin id and offset."""
        if self._most_room[1] < length:
            bin_id, remaining = self.opened, self.capacity
            self.opened += 1
        else:
            remaining = self._least_room_for(length)
            bin_id = self._bins_with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._bins_with_room[remaining - length].append(bin_id)
            self._refresh(remaining - length)
        return bin_id, self.capacity - remaining

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        value = remaining if self._bins_with_room[remaining] else 0
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])


def pack_documents(
    docs: DataFrame,
    workspace: Workspace,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and pack the pieces into ``capacity``-token sequences.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length``, ``ids`` (little-endian 32-bit), ``sequence_id`` and ``offset`` within
    the sequence. When a document is split, its first piece holds the remainder and the rest are
    full-length.

    A full-length piece forms its own sequence and is never shuffled. The lengths of the other
    pieces are hash-partitioned into shards of bounded size, which therefore have similar length
    distributions and are packed independently. Which pieces share a sequence does not depend on
    the input partitioning. ``tokenizer_file`` must be readable on every executor.

    Null or empty text produces only the end token. Every row is packed, even if its id is null or
    duplicated. Ties in length are broken by id. Other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    texts = repartition_if_small(
        select_columns(docs, doc_id="bigint(doc_id)", text=f"make_valid_utf8({TEXT})")
    )
    tokenized = texts.mapInArrow(
        partial(_tokenize_and_split, tokenizer_file, capacity, end_id), PIECE_SCHEMA
    )
    pieces, metrics = materialize(
        with_column_exprs(
            tokenized, number="monotonically_increasing_id()", checksum="crc32(ids)"
        ),
        workspace,
        short=f"count_if(length < {capacity})",
    )

    short_pieces = pieces.filter(f"length < {capacity}")
    num_shards = get_partition_count(metrics["short"], shard_pieces)
    lengths = with_column_exprs(
        short_pieces.drop("ids"),
        shard=f"pmod(xxhash64(doc_id, checksum), {num_shards})",
    )
    assignments = lengths.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(capacity, shard),
        "number long, sequence_id long, offset long",
    )
    full_pieces = with_column_exprs(
        pieces.filter(f"length = {capacity}"), sequence_id="2 * number + 1", offset="0L"
    )
    return (
        short_pieces.join(assignments, "number")
        .unionByName(full_pieces)
        .drop("number", "checksum")
    )


def _tokenize_and_split(
    tokenizer_file: str, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = WordwiseTokenizer(tokenizer_file)
    for docs in iter_text_slices(batches, SLICE_BYTES):
        token_ids, offsets = tokenizer.encode(docs["text"])
        token_ids = np.insert(token_ids.astype("<u4", copy=False), offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
        piece_idx = positions_within_segments(piece_counts)
        end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": build_binary_column(token_ids, lengths_to_offsets(end - start)),
            }
        )


def _pack_shard(capacity: int, shard: pa.Table) -> pa.Table:
    """Pack a shard's pieces by descending length, using even sequence ids unique to the shard."""
    tiebreakers = [(name, "ascending") for name in ("doc_id", "checksum", "number")]
    pieces = shard.sort_by([("length", "descending"), *tiebreakers])
    bin_ids, offsets = np.array(
        list(map(OpenBins(capacity).place, pieces["length"].to_pylist()))
    ).T
    sequence_ids = 2 * (shard["shard"][0].as_py() << 32 | bin_ids)
    return pa.table(
        {"number": pieces["number"], "sequence_id": sequence_ids, "offset": offsets}
    )
