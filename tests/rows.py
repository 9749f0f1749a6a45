"""Helpers for building small test tables. All people, payers and IDs are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slotsync.schema import TABLE_SCHEMAS, Columns, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
POSITION_COLUMNS = ("row_num", "fetch_seq", "load_seq", "response_id")

at = datetime.fromisoformat


def make_arrow_table(columns: Columns, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Missing values are null, except in position columns, which default to row numbers from 2.
    """
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    numbered_records = [
        dict.fromkeys(POSITION_COLUMNS, i) | dict(row)
        for i, row in enumerate(records, 2)
    ]
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(numbered_records, schema)


def make_df(
    spark: SparkSession, schema: str | Columns, rows: Iterable = ()
) -> DataFrame:
    """Create a DataFrame from rows.

    ``schema`` is an input table name, a DDL string such as ``"a int, b date"``, or a mapping.
    """
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or dict(
            column.split() for column in schema.split(", ")
        )
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def add_file(data_dir: Path | str, name: str, rows: Iterable) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_num = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[name], rows),
        table_dir / f"part-{part_num:03}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write every input table to ``data_dir``. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        add_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a table in ``data_dir`` without using Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as a sorted list.

    Return scalars if exactly one column is requested, and tuples otherwise.
    """
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def evaluate(
    spark: SparkSession, expression: str, inputs: Iterable, dtype: str = "string"
) -> list:
    """Evaluate a SQL expression over the column ``cell`` for each input value, in order."""
    df = make_df(spark, f"cell {dtype}", [(value,) for value in inputs])
    return [row[0] for row in df.selectExpr(expression).collect()]
