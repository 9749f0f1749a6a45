"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def runs(column: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return a ``(value, slice)`` pair for each run of equal integers."""
    offsets = find_run_bounds(column)
    return zip(column[offsets[:-1]].tolist(), map(slice, offsets[:-1], offsets[1:]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    alongside its key when both fit in 64 bits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = (keys.astype(np.uint64) << index_bits) | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return (packed & ((1 << index_bits) - 1)).view(np.int64)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column with no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of ``values``, split at element ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text`` each. Longer rows are not split."""
    for batch in batches:
        _, offsets = flatten_bytes(batch["text"])
        slice_bytes = offsets[-1] // (offsets[-1] // target_bytes + 1) + 1
        for _, row_slice in runs(offsets[:-1] // slice_bytes):
            yield batch[row_slice]


def find_word_ranges(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in a buffer of concatenated texts."""
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = (end - start).view(np.uint64)
        return mix(
            mix(blocks[start] << (64 - 8 * np.minimum(remaining, 8))) + remaining
        )

    hashes = hash_blocks(starts, ends)
    long_ranges = np.flatnonzero(ends - starts > 8)
    extra_blocks = (ends[long_ranges] - starts[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, extra_blocks)
    np.add.at(
        hashes,
        range_ids,
        hash_blocks(
            starts[range_ids] + 8 * (positions_within_segments(extra_blocks) + 1),
            ends[range_ids],
        ),
    )
    return hashes
