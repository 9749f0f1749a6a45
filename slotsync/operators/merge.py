"""Change detection for merging a batch into a keyed table.

Each operator takes tables with one row per key and returns only the rows to write, with an
``action`` column, so the write cost scales with the size of the change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotsync.functions.compare import differs, fingerprint
from slotsync.functions.sql import quoted, struct_of
from slotsync.operators.columns import (
    with_column_exprs,
    select_columns,
    require_columns,
)
from slotsync.operators.snapshots import get_distinct_keys

_UPSERT_ACTION_EXPR = "if(_stored IS NULL, 'inserted', 'updated')"


def classify_upserts(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Label each incoming row ``updated`` if its key is stored at least once, else ``inserted``."""
    require_columns(incoming, [key], "The batch")
    if key not in stored.columns:
        return with_column_exprs(incoming, action="'inserted'")
    stored_keys = with_column_exprs(get_distinct_keys(stored, key), _stored="true")
    return select_columns(
        incoming.join(stored_keys, key, "left"),
        *incoming.columns,
        action=_UPSERT_ACTION_EXPR,
    )


def changed_rows(
    stored: DataFrame, incoming: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return incoming rows that have a new key or differ from the stored row in ``compare_cols``.

    Nulls and empty strings compare as equal. The stored side is shuffled as a hash instead of full
    rows. Only doubles are left unhashed, because they are compared with a tolerance.
    """
    dtypes = dict(stored.dtypes)
    double_cols = [quoted(name) for name in compare_cols if dtypes[name] == "double"]
    hash_schema = {
        name: dtypes[name] for name in (key, *compare_cols) if dtypes[name] != "double"
    }
    signature_expr = (
        f"struct({', '.join([f'{fingerprint(hash_schema)} AS _hash', *double_cols])})"
    )
    change_conditions = [
        "NOT (_stored._hash <=> _incoming._hash)",
        *(
            differs(f"_stored.{name}", f"_incoming.{name}", "double")
            for name in double_cols
        ),
    ]
    stored_signatures = select_columns(stored, key, _stored=signature_expr)
    joined = with_column_exprs(incoming, _incoming=signature_expr).join(
        stored_signatures, key, "left"
    )
    return select_columns(
        joined.filter(" OR ".join(change_conditions)),
        *incoming.columns,
        action=_UPSERT_ACTION_EXPR,
    )


def get_patched_rows(
    stored: DataFrame,
    patches: DataFrame,
    key: str,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return stored rows that match a patch, with the selected columns overwritten, even by nulls.

    ``include`` limits which patch columns are used, and ``exclude`` is applied afterwards. Columns
    missing from either table are skipped, and patches for unknown keys are ignored.
    """
    require_columns(patches, [key], "The patch")
    update_cols = [
        name
        for name in patches.columns
        if name in stored.columns
        and name not in (key, *exclude)
        and (include is None or name in include)
    ]
    patched = stored.drop(*update_cols).join(
        select_columns(patches, key, *update_cols), key
    )
    return select_columns(patched, *stored.columns, action="'updated'")


def filter_newer_rows(
    stored: DataFrame, incoming: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Keep incoming rows that have a new key or are newer than the stored row by ``order_cols``.

    The stored row, if any, is included as ``replaced``.
    """
    joined = incoming.join(
        select_columns(stored, key, _stored=struct_of(stored.columns)), key, "left"
    )
    stored_sort_key = (
        f"struct({', '.join(f'_stored.{quoted(name)}' for name in order_cols)})"
    )
    newer_rows = joined.filter(
        f"_stored IS NULL OR {struct_of(order_cols)} > {stored_sort_key}"
    )
    return select_columns(
        newer_rows, *incoming.columns, action=_UPSERT_ACTION_EXPR, replaced="_stored"
    )
