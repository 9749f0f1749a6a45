"""Backfill derived columns across the mirror using the current lookups and calendar rules."""

from pyspark.sql import DataFrame

from slotsync.functions.compare import build_diff_conditions
from slotsync.functions.sql import prevent_inlining, struct_of
from slotsync.operators.columns import (
    cast_to_strings,
    with_column_exprs,
    select_columns,
)
from slotsync.operators.merge import get_patched_rows
from slotsync.plans import enrich
from slotsync.plans.lookups import Lookups
from slotsync.plans.records import get_current_records
from slotsync.schema import KEY, MIRROR_SCHEMA, RECORD_SCHEMA, SOURCE_FIELDS
from slotsync.sinks.mirror import Mirror
from slotsync.workspace import Workspace

RECOMPUTED_COLUMNS = {
    name: dtype
    for name, dtype in RECORD_SCHEMA.items()
    if name == "patient_case_name" or name not in SOURCE_FIELDS
}
_INPUT_COLUMNS = (
    "confirmation_status",
    "created_date",
    "patient_id",
    "payer_scenario",
    "start_date",
    "end_date",
    "appointment_reason",
)


def compute_corrections(mirror_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the appointments whose latest mirror row has stale derived columns.

    Each row includes its ``row_num``, the recomputed values and a ``changed_columns`` count.
    """
    current_df = get_current_records(
        select_columns(mirror_df, "row_num", KEY, *_INPUT_COLUMNS, *RECOMPUTED_COLUMNS)
    )
    recomputed_df = (
        with_column_exprs(current_df, stored=struct_of(RECOMPUTED_COLUMNS))
        .transform(enrich.with_service, lookups.service)
        .transform(enrich.with_completion, lookups.done)
        .transform(enrich.with_deletions)
        .transform(enrich.with_payer, lookups.patient)
        .transform(enrich.with_payer_code, lookups.insurer)
        .transform(enrich.with_calendar)
    )
    diff_conditions = build_diff_conditions("stored.", "", RECOMPUTED_COLUMNS).values()
    change_count_expr = prevent_inlining(
        " + ".join(f"int({condition})" for condition in diff_conditions)
    )
    diff_df = select_columns(
        recomputed_df,
        "row_num",
        KEY,
        *RECOMPUTED_COLUMNS,
        changed_columns=change_count_expr,
    )
    return diff_df.filter("changed_columns > 0")


def reenrich_mirror(
    mirror: Mirror, lookups: Lookups, workspace: Workspace
) -> DataFrame:
    """Upsert corrections into the mirror and return them. All other values are unchanged."""
    mirror.table.widen(MIRROR_SCHEMA)
    mirror_df = mirror.table.read()
    corrections_df = workspace.save(compute_corrections(mirror_df, lookups)).rows
    updates_df = cast_to_strings(
        select_columns(corrections_df, "row_num", *RECOMPUTED_COLUMNS), keep=["row_num"]
    )
    mirror.table.upsert(get_patched_rows(mirror_df, updates_df, "row_num"), "row_num")
    return corrections_df.drop("row_num")
