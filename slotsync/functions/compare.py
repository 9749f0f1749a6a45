"""SQL expressions for detecting changes between two versions of a record."""

from collections.abc import Mapping

from slotsync.functions.sql import literal, quoted

# Hours lose precision on a round trip through a sheet, so values this close are treated as equal.
TOLERANCE = 0.000001


def differs(left: str, right: str, data_type: str, blank_is_null: bool = False) -> str:
    """Build a null-safe inequality condition for two values of the given type."""
    if data_type == "double":
        within_tolerance = (
            f"coalesce(abs({left} - {right}) <= {literal(TOLERANCE)}, false)"
        )
        return f"NOT ({left} <=> {right} OR {within_tolerance})"
    if data_type == "string" and blank_is_null:
        return f"(coalesce({left}, '') <> coalesce({right}, ''))"
    return f"NOT ({left} <=> {right})"


def build_diff_conditions(
    left_prefix: str,
    right_prefix: str,
    column_types: Mapping[str, str],
    blank_is_null: bool = False,
) -> dict[str, str]:
    """Build an inequality condition per column, with a prefix such as ``old.`` for each side."""
    return {
        name: differs(
            f"{left_prefix}{name}", f"{right_prefix}{name}", data_type, blank_is_null
        )
        for name, data_type in column_types.items()
    }


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Build a comma-separated list of the names whose condition is true, preserving order."""
    name_exprs = (
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def fingerprint(column_types: Mapping[str, str]) -> str:
    """Compute a 128-bit row hash as 32 hex digits, treating null and empty strings as equal.

    Spark's hash skips nulls, so every column contributes a non-null value. Otherwise a value
    moving to an adjacent column could go undetected. The hash is for change detection only and
    is not cryptographic.
    """
    hash_inputs = ", ".join(
        f"coalesce({name}, '')" if data_type == "string" else f"isnull({name}), {name}"
        for name, data_type in zip(map(quoted, column_types), column_types.values())
    )
    hash_parts = (
        f"lpad(hex(xxhash64({seed}, {hash_inputs})), 16, '0')" for seed in (1, 2)
    )
    return f"translate(concat({', '.join(hash_parts)}), 'ABCDEF', 'abcdef')"
