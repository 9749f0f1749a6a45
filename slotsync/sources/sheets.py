"""Read sheets exported as CSV."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotsync.operators.columns import (
    aggregate,
    cast_to_strings,
    create_literal_df,
    with_column_exprs,
    select_columns,
)
from slotsync.workspace import Workspace

FIRST_DATA_ROW = 2

# Use RFC 4180 quoting without whitespace trimming, so that any string round-trips unchanged.
CSV_DIALECT = {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_sheet(
    spark: SparkSession, path: str, rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file or directory as string columns named by the header. Empty cells are ``''``.

    All files must have the same header; a mismatch fails the read.
    """
    raw_df = _scan(spark, path)
    return (
        cast_to_strings(raw_df).withColumnsRenamed(dict(rename or {}))
        if raw_df.columns
        else raw_df
    )


def read_sheet_with_row_numbers(
    workspace: Workspace,
    path: str,
    row_number_col: str = "row_num",
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read like ``read_sheet``, adding sheet row numbers that continue across files in name order.

    Cells may contain line breaks, so each file is read sequentially by a single task. Monotonically
    increasing IDs from that read are materialized once, then offset by the row counts of preceding
    files. Only the file list is sorted and broadcast; the rows are never shuffled.
    """
    raw_df = _scan(workspace.spark, path)
    if not raw_df.columns:
        return create_literal_df(workspace.spark, {row_number_col: "bigint"})
    indexed_df = with_column_exprs(
        raw_df, _file="_metadata.file_path", _id="monotonically_increasing_id()"
    )
    saved_df = workspace.save(indexed_df).rows
    file_stats = aggregate(saved_df, ["_file"], size="count(1)", first_id="min(_id)")
    preceding_row_count = (
        "sum(size) OVER (ORDER BY url_decode(replace(_file, '+', '%2B'))) - size"
    )
    file_offsets = select_columns(
        file_stats,
        "_file",
        _shift=f"{FIRST_DATA_ROW} + {preceding_row_count} - first_id",
    )
    numbered_df = with_column_exprs(
        saved_df.join(F.broadcast(file_offsets), "_file", "left"),
        **{row_number_col: "_id + _shift"},
    )
    string_df = cast_to_strings(
        select_columns(numbered_df, row_number_col, *raw_df.columns),
        keep=[row_number_col],
    )
    return string_df.withColumnsRenamed(dict(rename or {}))


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_DIALECT).csv(path, header=True, enforceSchema=False)
