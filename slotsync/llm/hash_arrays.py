"""Read-only lookup tables from 64-bit hashes to integer rows, backed by memory-mapped arrays.

Tables are sharded by hash range, with one file per shard. Each shard's directory points to buckets
of about eight sorted keys, so only the low bits of each key need to be stored. Value rows have
low cardinality and are dictionary-encoded.
"""

from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from slotsync.llm.arrays import mix, runs, stable_argsort

KEYS_PER_BUCKET = 8


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one hash per row from integer columns of equal length."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = extend_hashes(hashes, column)
    return hashes


def extend_hashes(hashes: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Combine existing row hashes with an additional column."""
    return mix(hashes + column.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Assign each key a shard ID by range, so sorted keys produce sorted shard IDs."""
    return ((keys >> 32) * shard_count >> 32).view(np.int64)


def _assign_buckets(keys: np.ndarray, bucket_count: int) -> np.ndarray:
    return assign_shards(keys * np.uint64(0xD1342543DE82EF95), bucket_count)


def serialize_shard(keys: np.ndarray, values: np.ndarray, key_dtype: type) -> bytes:
    """Serialize a shard's distinct keys and their values (one array per field) to Arrow IPC.

    With a 32-bit ``key_dtype``, the collision rate is about one in 500 million keys.
    """
    bucket_count = len(keys) // KEYS_PER_BUCKET + 1
    bucket_ids = _assign_buckets(keys, bucket_count)
    stored_keys = keys.astype(key_dtype)
    order = stable_argsort(stored_keys)
    order = order[stable_argsort(bucket_ids[order])]
    directory = np.zeros(bucket_count + 1, np.int32)
    np.cumsum(np.bincount(bucket_ids, minlength=bucket_count), out=directory[1:])

    codes = pa.array(hash_rows(values)).dictionary_encode().indices.to_numpy() + 1
    value_dictionary = np.zeros(
        (len(values), codes.max() + 1), np.min_scalar_type(values.max())
    )
    value_dictionary[:, codes] = values
    arrays = {
        "directory": directory,
        "keys": stored_keys[order],
        "codes": codes[order].astype(np.min_scalar_type(codes.max())),
        "values": value_dictionary.T.ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    return batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()


class _Shard(NamedTuple):
    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    def codes_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's dictionary code (0 if missing) using a vectorized binary search."""
        bucket_ids = _assign_buckets(keys, len(self.directory) - 1)
        query_keys = keys.astype(self.keys.dtype)
        positions = self.directory.take(bucket_ids).astype(np.int64)
        sizes = self.directory.take(bucket_ids + 1) - positions
        for _ in range(int(sizes.max() - 1).bit_length()):
            half = sizes >> 1
            positions += half * (
                self.keys.take(positions + half, mode="clip") <= query_keys
            )
            sizes -= half
        is_match = (sizes > 0) & (self.keys.take(positions, mode="clip") == query_keys)
        return self.codes.take(positions, mode="clip") * is_match


class MappedTable:
    """A memory-mapped lookup table under ``shard=<number>`` in a local or mounted directory."""

    def __init__(self, folder: Path, shard_count: int, fields: int) -> None:
        if not folder.is_dir():
            raise FileNotFoundError(f"{folder} cannot be seen from this machine")
        self._folder = folder
        self._shard_count = shard_count
        self._fields = fields
        self._mapped: dict[int, _Shard | None] = {}

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the values for ``keys`` as one array per field, with zeros for missing keys."""
        shard_ids = assign_shards(keys, self._shard_count)
        order = stable_argsort(shard_ids)
        shard_slices = [
            (shard, key_slice)
            for shard_id, key_slice in runs(shard_ids[order])
            if (shard := self._shard(shard_id))
        ]
        dtype = np.result_type(
            np.uint8, *{shard.values.dtype for shard, _ in shard_slices}
        )
        keys, results = keys.take(order), np.zeros((len(keys), self._fields), dtype)
        for shard, key_slice in shard_slices:
            value_dictionary = shard.values.reshape(-1, self._fields)
            results[key_slice] = value_dictionary.take(
                shard.codes_of(keys[key_slice]), axis=0
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return results.take(inverse_order, axis=0).T

    def _shard(self, shard_id: int) -> _Shard | None:
        if shard_id not in self._mapped:
            path = next((self._folder / f"shard={shard_id}").glob("part-*"), None)
            self._mapped[shard_id] = path and _mmap_shard(path)
        return self._mapped[shard_id]


def _mmap_shard(path: Path) -> _Shard:
    with pa.memory_map(str(path)) as source:
        batch = pa.ipc.open_stream(source).read_next_batch()
    return _Shard(*(batch[name].values.to_numpy() for name in _Shard._fields))
