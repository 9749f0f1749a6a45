"""Joins that tolerate key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.functions.sql import quoted, struct_of
from slotsync.operators.columns import with_column_exprs

BROADCAST_THRESHOLD_BYTES = 8 << 20


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if the size estimated from the source files is at most ``max_bytes``.

    The check does not trigger a Spark job. A DataFrame of unknown size is treated as large.
    """
    estimated_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def attach(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on shared key columns, allowing skewed keys in ``left`` to be split across tasks.

    No broadcast is forced: Spark broadcasts ``right`` if it is below the session's threshold.
    Otherwise, adaptive query execution (AQE) splits skewed partitions, but only when both sides
    come directly from a shuffle. A side just grouped by the join keys would skip its shuffle and
    prevent this, so the keys of ``right`` pass through a generator to hide their partitioning.
    Do not group the result by the same keys; aggregate ``left`` before the join instead.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    value_exprs = [quoted(name) for name in right.columns if name not in keys]
    return _join(left, keys, right, keys, value_exprs, how)


def look_up(df: DataFrame, lookup: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the lookup value for a key column or expression, or null if unmatched.

    ``lookup`` must have one row per ``lookup_key`` and a ``lookup_value`` column. Small lookup
    tables are broadcast; large ones are joined as in ``attach``.
    """
    if key not in df.columns:
        return look_up(
            with_column_exprs(df, _sought=key), lookup, "_sought", output_col
        ).drop("_sought")
    value_expr = f"lookup_value AS {quoted(output_col)}"
    return _join(
        df, [key], broadcast_if_small(lookup), ["lookup_key"], [value_expr], "left"
    )


def _join(
    left: DataFrame,
    left_keys: Sequence[str],
    right: DataFrame,
    right_keys: Sequence[str],
    value_exprs: Sequence[str],
    how: str,
) -> DataFrame:
    key_aliases = [f"_key_{index}" for index in range(len(left_keys))]
    generator_expr = (
        f"inline(array({struct_of(right_keys)})) AS ({', '.join(key_aliases)})"
    )
    join_condition = " AND ".join(
        f"{quoted(key)} = {alias}" for key, alias in zip(left_keys, key_aliases)
    )
    return left.join(
        right.selectExpr(generator_expr, *value_exprs), F.expr(join_condition), how
    ).drop(*key_aliases)
