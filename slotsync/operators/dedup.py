"""Deduplication by row content or by key.

Both operators are aggregations, so partial aggregation limits each task's output to one row per
group, regardless of how many duplicates it reads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotsync.functions.sql import quoted, struct_of
from slotsync.operators.columns import aggregate


def deduplicate_keep_first(df: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate on all columns except ``position_col``, keeping the lowest position."""
    dedup_cols = [name for name in df.columns if name != position_col]
    deduplicated = aggregate(
        df, dedup_cols, **{position_col: f"min({quoted(position_col)})"}
    )
    return deduplicated.selectExpr(*map(quoted, df.columns))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregations: str
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols`` with nulls first.

    ``aggregations`` are additional aggregate expressions computed over all rows for the key.
    """
    value_struct = struct_of(name for name in df.columns if name not in keys)
    latest = aggregate(
        df,
        keys,
        _last=f"max_by({value_struct}, {struct_of(order_cols)})",
        **aggregations,
    )
    columns = (
        quoted(name) if name in keys else f"_last.{quoted(name)}" for name in df.columns
    )
    return latest.selectExpr(*columns, *map(quoted, aggregations))
