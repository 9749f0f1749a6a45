"""Safe spelling of names and values inside expression text."""

from collections.abc import Iterable
from datetime import date, datetime

Value = str | int | float | date | datetime | None


def quoted(name: str) -> str:
    """A column name that may hold spaces, dots or keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """A Python value as a constant. Datetimes are wall-clock times without a zone."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def literals(values: Iterable[Value]) -> str:
    """Constants separated by commas, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def prevent_inlining(expression: str) -> str:
    """A column's expression in a form that later filters refer to instead of copying it.

    A copy costs a second evaluation, and one that spans dozens of columns can exhaust the
    optimizer's memory as it infers constraints. A projection may hold one such column.
    """
    return f"explode(array({expression}))"


def struct_of(names: Iterable[str]) -> str:
    """The named columns as one value, which compares field by field with nulls first."""
    return f"struct({', '.join(map(quoted, names))})"
