"""Select completed runs and deduplicate their snapshots into appointment observations."""

from pyspark.sql import DataFrame

from slotsync.functions.cells import plain_id, read_time
from slotsync.operators.columns import with_column_exprs, select_columns
from slotsync.operators.dedup import get_latest_per_key
from slotsync.operators.filters import filter_nonempty_keys
from slotsync.operators.joins import attach, broadcast_if_small
from slotsync.plans.records import build_cleaning_expressions
from slotsync.schema import KEY, TIME_COLUMNS

COMPLETE = "complete"

# An appointment has at most one observation per run, which bounds the window partition size.
APPOINTMENT_WINDOW = f"OVER (PARTITION BY {KEY} ORDER BY run_at)"


def get_completed_runs(runs_df: DataFrame) -> DataFrame:
    """Return the ``run_at`` of each run marked complete in its manifest."""
    return select_columns(runs_df.filter(f"outcome = '{COMPLETE}'"), "run_at")


def get_full_runs(snapshots_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return completed, non-empty runs with ``run_num`` and the previous and next run times.

    There is only one row per run, so the unpartitioned window is cheap.
    """
    nonempty_runs_df = select_columns(snapshots_df, "run_at").distinct()
    run_window = "OVER (ORDER BY run_at)"
    return with_column_exprs(
        get_completed_runs(runs_df).join(nonempty_runs_df, "run_at", "left_semi"),
        run_num=f"row_number() {run_window}",
        previous_run_at=f"lag(run_at) {run_window}",
        next_run_at=f"lead(run_at) {run_window}",
    )


def sightings(snapshots_df: DataFrame, runs_df: DataFrame, *fields: str) -> DataFrame:
    """Return cleaned ``fields`` from the last fetched row per appointment and completed run."""
    completed_df = attach(
        snapshots_df,
        broadcast_if_small(get_completed_runs(runs_df)),
        ["run_at"],
        "left_semi",
    )
    valid_df = filter_nonempty_keys(
        select_columns(
            completed_df, "run_at", "fetch_seq", *fields, appt_id=plain_id(KEY)
        ),
        KEY,
    )
    if fields:
        deduped_df = get_latest_per_key(valid_df, [KEY, "run_at"], ["fetch_seq"]).drop(
            "fetch_seq"
        )
    else:
        deduped_df = valid_df.drop("fetch_seq").distinct()
    timestamp_exprs = {
        field: read_time(field) for field in fields if field in TIME_COLUMNS
    }
    return with_column_exprs(
        deduped_df, **build_cleaning_expressions(*fields) | timestamp_exprs
    )
