"""Consecutive row numbering without a single-partition sort."""

from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from slotsync.functions.sql import quoted
from slotsync.operators.columns import aggregate, with_column_exprs

MIN_BLOCKS = 32
MAX_BLOCKS = 10_000


def add_row_numbers(
    df: DataFrame, order_col: str, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive numbers from ``start`` as ``output_col``, ordered by a unique numeric column.

    Rows are split by quantile into blocks of roughly equal size. Each block is numbered
    independently and offset by the row count of the preceding blocks. The boundaries are fixed in
    the plan, so task retries produce the same numbers. ``order_col`` is scanned twice up front, so
    materialize ``df`` first if it is expensive to compute.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(max(num_partitions, MIN_BLOCKS), MAX_BLOCKS)
    probabilities = [block / num_blocks for block in range(1, num_blocks)]
    boundaries = sorted(
        set(df.approxQuantile(order_col, probabilities, 0.25 / num_blocks))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-inf, *boundaries, inf], inputCol=order_col, outputCol="_block"
    )
    bucketed = bucketizer.transform(df)

    block_sizes = dict(aggregate(bucketed, ["_block"], size="count(1)").collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(len(boundaries))),
        initial=start - 1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[int(_block)]"
    row_number_expr = (
        f"row_number() OVER (PARTITION BY _block ORDER BY {quoted(order_col)})"
    )
    return with_column_exprs(
        bucketed, **{output_col: f"{offset_expr} + {row_number_expr}"}
    ).drop("_block")
