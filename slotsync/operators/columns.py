"""Helpers for adding, validating, casting and aggregating columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotsync.functions import cells
from slotsync.functions.sql import Value, literal, quoted
from slotsync.functions.text import blank_to_null
from slotsync.schema import Columns

Conversion = str | Callable[[Column], Column]
"""A Spark SQL type name, ``"id"`` for a normalized ID, or a function that transforms the column."""

_READERS = {
    "id": cells.plain_id,
    "string": blank_to_null,
    "int": cells.read_integer,
    "double": cells.read_number,
}
_TIME_READERS = {"date": cells.read_date, "timestamp_ntz": cells.read_time}


def require_columns(rows: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise ``KeyError`` if ``rows`` is missing any of the named columns."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise KeyError(f"{description} lacks the columns: {', '.join(missing)}")


def with_column_exprs(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expression strings."""
    if expressions.keys().isdisjoint(rows.columns):
        return rows.selectExpr("*", *_alias_expressions(expressions))
    return rows.selectExpr(
        *_alias_expressions({name: quoted(name) for name in rows.columns} | expressions)
    )


def select_columns(rows: DataFrame, /, *names: str, **expressions: str) -> DataFrame:
    """Select the named columns, followed by columns derived from SQL expressions."""
    return rows.selectExpr(*map(quoted, names), *_alias_expressions(expressions))


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [
        sql if sql in (name, quoted(name)) else f"{sql} AS {quoted(name)}"
        for name, sql in expressions.items()
    ]


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Split the generated code at this point in the plan without changing the data.

    Whole-stage codegen emits one method per stage, and the JVM does not JIT-compile methods over
    8,000 bytes, a limit the rules for a full record exceed. A generator starts a new method.
    """
    return rows.selectExpr("*", "explode(array(0)) AS _break").drop("_break")


def transform_columns(
    rows: DataFrame, names: Iterable[str], transform: Callable[[str], str]
) -> DataFrame:
    """Apply a function from ``slotsync.functions`` to the named columns, skipping missing ones."""
    return with_column_exprs(
        rows,
        **{name: transform(quoted(name)) for name in names if name in rows.columns},
    )


def aggregate(
    rows: DataFrame, group_cols: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Compute SQL aggregate expressions per group, or globally if ``group_cols`` is empty."""
    return rows.groupBy(*map(F.expr, map(quoted, group_cols))).agg(
        *map(F.expr, _alias_expressions(aggregations))
    )


def create_literal_df(
    spark: SparkSession, schema: Columns, data: Sequence[Sequence[Value]] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literals without starting a Python worker."""

    def format_row(row: Sequence[Value]) -> str:
        typed_values = zip(row, schema.values(), strict=True)
        return (
            "("
            + ", ".join(
                f"cast({literal(value)} AS {dtype})" for value, dtype in typed_values
            )
            + ")"
        )

    values_sql = ", ".join(map(format_row, data or [[None] * len(schema)]))
    df = spark.sql(f"VALUES {values_sql} AS constant({', '.join(map(quoted, schema))})")
    return df if data else df.limit(0)


def align_to_schema(rows: DataFrame, schema: Columns) -> DataFrame:
    """Select exactly the schema's columns by name, filling missing ones with typed nulls."""
    projection = {
        name: quoted(name) if name in rows.columns else f"cast(NULL AS {dtype})"
        for name, dtype in schema.items()
    }
    return select_columns(rows, **projection)


def _cast_expression(
    value_expr: str, source_type: str, target_type: str, time_formats: Sequence[str]
) -> str:
    """Build a cast from ``source_type`` to ``target_type`` that yields null on failure."""
    if source_type == "string" and target_type in _READERS:
        return _READERS[target_type](value_expr)
    if source_type == "string" and target_type in _TIME_READERS:
        return _TIME_READERS[target_type](value_expr, time_formats)
    if source_type in ("float", "double"):
        value_expr = f"nanvl({value_expr}, NULL)"
    if target_type == "id":
        return cells.format_numeric_id(value_expr)
    return f"try_cast({value_expr} AS {target_type})"


def cast_columns(
    rows: DataFrame,
    conversions: Mapping[str, Conversion],
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Cast columns. Unparseable values become null and missing columns are skipped.

    ``time_formats`` lists additional patterns to try when parsing strings as dates or timestamps.

    Raises:
        ValueError: A custom conversion cannot be applied to its column.
    """
    dtypes = dict(rows.dtypes)
    applicable = {
        name: conversion for name, conversion in conversions.items() if name in dtypes
    }
    cast_exprs = {
        name: _cast_expression(quoted(name), dtypes[name], target_type, time_formats)
        for name, target_type in applicable.items()
        if isinstance(target_type, str)
    }
    result = with_column_exprs(rows, **cast_exprs)
    for name, conversion in applicable.items():
        if name not in cast_exprs:
            try:
                result = result.withColumn(name, conversion(F.col(quoted(name))))
            except Exception as error:
                raise ValueError(f"Cannot convert column {name!r}: {error}") from error
    return result


def cast_to_strings(
    rows: DataFrame, keep: Sequence[str] = (), time_format: str | None = None
) -> DataFrame:
    """Format all columns not in ``keep`` as sheet cell strings, with nulls as empty strings.

    ``time_format`` is a Spark datetime pattern that overrides the sheet's timestamp format.
    """

    def format_column(name: str, dtype: str) -> str:
        if time_format and dtype.startswith("timestamp"):
            return f"coalesce(date_format({quoted(name)}, {literal(time_format)}), '')"
        return cells.format_cell(quoted(name), dtype)

    string_exprs = {
        name: format_column(name, dtype)
        for name, dtype in rows.dtypes
        if name not in keep
    }
    return with_column_exprs(rows, **string_exprs)
