"""Compute the corpus n-gram counts needed for Kneser-Ney smoothing.

Token ids are assigned by descending word frequency. ``NgramCounts`` is an array of columns: the n
token ids, followed by the n-gram's count. Below the highest order, this is the continuation count
(the number of distinct preceding words), and four more columns describe the n-grams that extend
it: the sum of their counts, and how many have a count of 1, 2 and 3+.

Counts are pre-aggregated, hash-partitioned by the full n-gram, and shuffled as compressed blocks of
about five bytes per n-gram. Frequent words and contexts therefore cause no partition skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from slotsync.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    hash_byte_ranges,
    find_run_bounds,
    runs,
    iter_text_slices,
    find_word_ranges,
)
from slotsync.llm.hash_arrays import MappedTable, hash_rows, assign_shards
from slotsync.operators.columns import aggregate

UNKNOWN, START, END, FIRST_WORD = range(4)
CONTEXT_FIELDS = 4
SLICE_BYTES = 3 << 20
MAX_FAN_OUT = 256

SUMMARY_COLUMNS = ("grams", "total", "once", "twice", "thrice", "four_times")
"""Per-block summary statistics over n-grams with a positive count."""

NgramCounts = Sequence[np.ndarray]

_BLOCK_SCHEMA = "shard long, block binary"


class EncodedSentences(NamedTuple):
    """Texts as a flat array of token ids, each with start-token padding and an end token."""

    numbers: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each word, keyed by its hash in the ``word`` column."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_chunks = [
                _hash_words(chunk["text"])[0]
                for chunk in iter_text_slices([batch], SLICE_BYTES)
            ]
            hashes = pa.chunked_array(
                [chunk.view(np.int64) for chunk in hash_chunks], pa.int64()
            )
            yield pa.record_batch(
                hashes.value_counts().flatten(), names=["word", "count"]
            )

    return aggregate(
        texts.mapInArrow(count_batches, "word long, count long"),
        ["word"],
        count="sum(count)",
    )


def encode_sentences(
    texts: pa.Array, vocabulary: MappedTable, order: int
) -> EncodedSentences:
    """Encode texts as token ids and look up each word's frequency in the training data."""
    hashes, lengths = _hash_words(texts)
    encoded = pa.array(hashes).dictionary_encode()
    vocab_entries = vocabulary.look_up(encoded.dictionary.to_numpy()).take(
        encoded.indices.to_numpy(), axis=1
    )
    offsets = lengths_to_offsets(lengths + order)
    positions = np.arange(len(hashes)) + np.repeat(
        np.arange(1, len(lengths) + 1) * order - 1, lengths
    )
    token_ids = np.full(offsets[-1], START)
    counts = np.zeros(offsets[-1], np.int64)
    token_ids[positions], counts[positions] = vocab_entries
    token_ids[offsets[1:] - 1] = END
    return EncodedSentences(token_ids, counts, offsets)


def count_highest_order(
    texts: DataFrame,
    open_vocabulary: Callable[[], MappedTable],
    order: int,
    num_shards: int,
) -> DataFrame:
    """Count highest-order n-grams, returning one row per shard with its ``block`` and summary."""

    def emit_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[NgramCounts]:
        vocabulary = open_vocabulary()
        for chunk in iter_text_slices(batches, SLICE_BYTES):
            token_ids = encode_sentences(chunk["text"], vocabulary, order).numbers
            ends = np.flatnonzero(token_ids != START)
            columns = [token_ids[ends - lag] for lag in reversed(range(order))]
            yield [*columns, np.ones_like(ends, bool)]

    return _sum_counts_by_shard(texts, emit_counts, order, num_shards)


def count_lower_order(
    higher_order_df: DataFrame, order: int, num_shards: int
) -> DataFrame:
    """Derive the count blocks for ``order`` from those of the next higher order."""

    def emit_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[NgramCounts]:
        for batch in batches:
            for block in batch["block"]:
                ngram_counts = deserialize_counts(block.as_py())[: order + 2]
                *ngram, count = ngram_counts.compress(ngram_counts[-1] > 0, axis=1)
                yield [*ngram[1:], np.ones_like(count, bool)]
                context_stats = [
                    np.zeros_like(count, bool),
                    count,
                    count == 1,
                    count == 2,
                    count >= 3,
                ]
                yield [*ngram[:-1], *context_stats]

    return _sum_counts_by_shard(
        higher_order_df.select("block"), emit_counts, order, num_shards
    )


def serialize_counts(ngram_counts: np.ndarray) -> bytes:
    """Serialize counts to a block, compressing by byte plane since most high bytes are zero."""
    widths = [
        (int(max_value).bit_length() + 7) // 8 for max_value in ngram_counts.max(axis=1)
    ]
    column_bytes = (
        np.ascontiguousarray(ngram_counts, "<i8")
        .view(np.uint8)
        .reshape(len(ngram_counts), -1, 8)
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * ngram_counts.shape[1]
    )
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(column_bytes, widths):
        for plane in column.T[:width]:
            parts.append(compressor.compress(plane.tobytes()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def deserialize_counts(block: bytes) -> np.ndarray:
    """Deserialize a block produced by ``serialize_counts``."""
    widths = block[1 : block[0] + 1]
    payload = block[block[0] + 1 :]
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        sum(widths), -1
    )
    column_bytes = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    targets = (
        column[:, byte]
        for column, width in zip(column_bytes, widths)
        for byte in range(width)
    )
    for target, plane in zip(targets, planes):
        target[:] = plane
    return column_bytes.view("<i8")[:, :, 0]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and the word count of each text."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, ends = find_word_ranges(data, offsets)
    return hash_byte_ranges(data, starts, ends), np.diff(
        np.searchsorted(starts, offsets)
    )


def _sum_counts(ngram_counts: NgramCounts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by n-gram and return the totals and their hashes, both sorted by hash."""
    keys = hash_rows(ngram_counts[:order])
    sort_indices = np.argsort(keys)
    run_ends = find_run_bounds(keys[sort_indices])[1:] - 1
    unique_indices = sort_indices.take(run_ends)
    totals = np.empty((len(ngram_counts), len(run_ends)), np.int64)
    for i, column in enumerate(ngram_counts):
        if i < order:
            totals[i] = column.take(unique_indices)
        else:
            totals[i] = np.diff(
                column.take(sort_indices).cumsum().take(run_ends), prepend=0
            )
    return totals, keys.take(unique_indices)


def _sum_counts_by_shard(
    rows: DataFrame,
    emit_counts: Callable[[Iterable[pa.RecordBatch]], Iterator[NgramCounts]],
    order: int,
    num_shards: int,
) -> DataFrame:
    """Shuffle the counts emitted from ``rows`` to their shards and sum them per shard.

    Splitting counts across thousands of shards at once produces blocks too small to compress. In
    that case the shuffle runs in multiple passes, each targeting a narrower range of shards.
    """
    num_passes = max(1, ceil(log(num_shards, MAX_FAN_OUT)))
    first_width, *remaining_widths = (
        ceil(num_shards ** (1 / num_passes)) ** passes_left
        for passes_left in reversed(range(num_passes))
    )

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ngram_counts in emit_counts(batches):
            yield _partition_counts(
                ngram_counts,
                order,
                num_shards,
                first_width,
                sender=TaskContext.get().partitionId(),
            )

    def make_partitioner(width: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: pa.table(
            _partition_counts(
                _concat_blocks(group),
                order,
                num_shards,
                width,
                sender=group["shard"][0].as_py(),
            )
        )

    blocks_df = rows.mapInArrow(partition_batches, _BLOCK_SCHEMA)
    for width in remaining_widths:
        blocks_df = blocks_df.groupBy("shard").applyInArrow(
            make_partitioner(width), _BLOCK_SCHEMA
        )
    schema = ", ".join([_BLOCK_SCHEMA, *(f"{name} long" for name in SUMMARY_COLUMNS)])
    return blocks_df.groupBy("shard").applyInArrow(
        lambda shard: _merge_shard(order, shard), schema
    )


def _partition_counts(
    ngram_counts: NgramCounts, order: int, num_shards: int, width: int, sender: int
) -> pa.RecordBatch:
    """Build one block per range of ``width`` shards, spreading senders round-robin within it."""
    ngram_counts, keys = _sum_counts(ngram_counts, order)
    blocks = {
        range_index * width + sender % width: serialize_counts(ngram_counts[:, run])
        for range_index, run in runs(assign_shards(keys, num_shards) // width)
    }
    return pa.record_batch(
        {
            "shard": pa.array(list(blocks), pa.int64()),
            "block": pa.array(list(blocks.values()), pa.binary()),
        }
    )


def _concat_blocks(blocks: pa.Table) -> np.ndarray:
    """Deserialize and concatenate blocks, zero-filling any missing trailing columns."""
    count_arrays = [deserialize_counts(block.as_py()) for block in blocks["block"]]
    offsets = lengths_to_offsets(
        [ngram_counts.shape[1] for ngram_counts in count_arrays]
    )
    combined = np.zeros((max(map(len, count_arrays)), offsets[-1]), np.int64)
    for ngram_counts, start, end in zip(count_arrays, offsets, offsets[1:]):
        combined[: len(ngram_counts), start:end] = ngram_counts
    return combined


def _merge_shard(order: int, blocks: pa.Table) -> pa.Table:
    ngram_counts, _ = _sum_counts(_concat_blocks(blocks), order)
    count = ngram_counts[order]
    summary = [
        np.count_nonzero(count),
        count.sum(),
        *((count == n).sum() for n in (1, 2, 3, 4)),
    ]
    row = {"shard": blocks["shard"][0].as_py(), "block": serialize_counts(ngram_counts)}
    return pa.Table.from_pylist([row | dict(zip(SUMMARY_COLUMNS, map(int, summary)))])
