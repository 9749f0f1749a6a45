"""Reconciliation of a new snapshot with previously published rows."""

from pyspark.sql import DataFrame

from slotsync.functions.sql import quoted, struct_of
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach


def get_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys."""
    return select_columns(df, key).filter(f"{quoted(key)} IS NOT NULL").distinct()


def get_missing_keys(published: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """Return published keys that are missing from the snapshot."""
    return get_distinct_keys(published, key).join(
        get_distinct_keys(fresh, key), key, "left_anti"
    )


def get_impacted_keys(fresh: DataFrame, missing_keys: DataFrame, key: str) -> DataFrame:
    """Return the keys a snapshot may change: the union of its own keys and the missing keys."""
    return get_distinct_keys(
        select_columns(fresh, key).union(select_columns(missing_keys, key)), key
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key appears in ``keys_df``, preserving duplicates."""
    return attach(df, get_distinct_keys(keys_df, key), [key], "left_semi")


def join_latest_versions(
    fresh: DataFrame,
    published: DataFrame,
    key: str,
    fresh_order: str,
    published_order: str,
    expected: str,
) -> DataFrame:
    """Return one row per impacted key, with each side's latest row as ``fresh`` and ``old``.

    A key is impacted if it is in the snapshot or is flagged ``vanished``: missing from the
    snapshot even though one of its published rows satisfies the ``expected`` predicate. This is
    equivalent to chaining ``get_missing_keys``, ``get_impacted_keys``, ``filter_by_keys`` and an
    outer join, but shuffles each side only once. Rows with a null key are ignored.
    """

    def build_latest_row_expr(df: DataFrame, order_col: str) -> str:
        return f"max_by({struct_of(name for name in df.columns if name != key)}, {quoted(order_col)})"

    has_key = f"{quoted(key)} IS NOT NULL"
    latest_fresh = aggregate(
        fresh.filter(has_key), [key], fresh=build_latest_row_expr(fresh, fresh_order)
    )
    latest_published = aggregate(
        with_column_exprs(published.filter(has_key), _expected=expected),
        [key],
        old=build_latest_row_expr(published, published_order),
        expected="bool_or(_expected)",
    )
    impacted = latest_fresh.join(latest_published, key, "full_outer").filter(
        "fresh IS NOT NULL OR expected"
    )
    return select_columns(impacted, key, "fresh", "old", vanished="fresh IS NULL")
