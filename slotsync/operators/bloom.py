"""A Bloom filter backed by a DataFrame, so it can exceed a single machine's memory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.functions.sql import quoted
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach

BROADCAST_KEYS = 1 << 25
"""Maximum filter capacity to broadcast, at two bytes per key. Larger filters use a shuffle join."""

_KEYS_PER_WORD = 4
_PAGE_WORDS = 64
_BITS_PER_KEY = 6


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with 64 words per row. All bits for a key fall in the same word."""

    pages: DataFrame
    capacity: int

    @classmethod
    def of(cls, df: DataFrame, key: str, capacity: int) -> "BloomFilter":
        """Build a filter from a column. The false positive rate is about 1/250 at ``capacity``."""
        hashed = with_column_exprs(df, **_locate_key(key, capacity))
        words = aggregate(hashed, ["_page", "_slot"], bits="bit_or(_mask)")
        pages = aggregate(
            words, ["_page"], used="map_from_entries(collect_list(struct(_slot, bits)))"
        )
        dense_words_expr = f"transform(sequence(0, {_PAGE_WORDS - 1}), slot -> coalesce(used[slot], 0))"
        return cls(select_columns(pages, "_page", _words=dense_words_expr), capacity)

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean membership column, with rare false positives and no false negatives."""
        hashed = with_column_exprs(df, **_locate_key(key, self.capacity))
        if self.capacity <= BROADCAST_KEYS:
            joined = hashed.join(F.broadcast(self.pages), "_page", "left")
        else:
            joined = attach(hashed, self.pages, ["_page"])
        might_contain = "_words IS NOT NULL AND ~_words[_slot] & _mask = 0"
        return with_column_exprs(joined, **{output_col: might_contain}).drop(
            "_page", "_slot", "_mask", "_words"
        )

    def screen(self, df: DataFrame, key: str) -> DataFrame:
        """Keep rows whose key (a column or expression) is in the set, plus rare false positives.

        If the filter is too large to broadcast, all rows are returned, since probing it would
        require the shuffle it is meant to avoid.
        """
        if self.capacity > BROADCAST_KEYS:
            return df
        # With no generator in the plan, the other columns are decoded only for matching rows.
        probed = self.probe(with_column_exprs(df, _sought=key), "_sought", "_found")
        return probed.filter("_found").drop("_sought", "_found")


def _locate_key(key: str, capacity: int) -> dict[str, str]:
    num_pages = capacity // (_KEYS_PER_WORD * _PAGE_WORDS) + 1
    # Make these non-nullable, or Spark would recompute the key in a null filter before the join.
    return {
        "_page": f"coalesce(pmod(xxhash64(1, {quoted(key)}), {num_pages}), 0)",
        "_slot": f"coalesce(int(pmod(xxhash64(3, {quoted(key)}), {_PAGE_WORDS})), 0)",
        "_mask": f"coalesce({_bit_mask(key)}, 0)",
    }


def _bit_mask(key: str) -> str:
    bit_positions = (
        f"int(shiftright(xxhash64(2, {quoted(key)}), {6 * n}) & 63)"
        for n in range(_BITS_PER_KEY)
    )
    return " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
