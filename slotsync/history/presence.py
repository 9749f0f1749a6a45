"""Appointment churn and gap detection across full runs."""

from pyspark.sql import DataFrame

from slotsync.history.sightings import APPOINTMENT_WINDOW, get_full_runs, sightings
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach, broadcast_if_small
from slotsync.schema import KEY
from slotsync.settings import SyncSettings
from slotsync.sources.slices import with_window


def compute_run_churn(
    snapshots_df: DataFrame, runs_df: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Count appointments added, retained and missing in each full run versus the previous one.

    A missing appointment counts as ``vanished`` if its start falls within the new run's window,
    and as ``out_of_window`` otherwise.
    """
    full_runs_df = with_window(get_full_runs(snapshots_df, runs_df), settings)
    next_runs_df = select_columns(
        full_runs_df,
        run_at="previous_run_at",
        following_at="run_at",
        first="cast(window_start AS timestamp_ntz)",
        last="cast(window_end AS timestamp_ntz)",
    )
    observations_df = with_column_exprs(
        sightings(snapshots_df, runs_df, "start_date"),
        seen_again_at=f"lead(run_at) {APPOINTMENT_WINDOW}",
    )
    is_retained = "seen_again_at <=> following_at"
    retention_df = aggregate(
        attach(observations_df, broadcast_if_small(next_runs_df), ["run_at"]),
        ["run_at", "following_at"],
        ids="count(1)",
        kept=f"count_if({is_retained})",
        vanished=f"count_if(NOT {is_retained} AND start_date BETWEEN first AND last)",
    )
    # Emit two rows per run: its own ID count, and its retention counts attributed to the next run.
    deltas_df = retention_df.selectExpr(
        """stack(2, run_at, ids, 0L, 0L, 0L, following_at, -kept, kept, vanished,
        ids - kept - vanished) AS (run_at, added, kept, vanished, out_of_window)"""
    )
    run_pairs_df = select_columns(full_runs_df, "run_at", "previous_run_at").filter(
        "previous_run_at IS NOT NULL"
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in deltas_df.columns[1:]}
    return aggregate(
        run_pairs_df.join(deltas_df, "run_at", "left"),
        run_pairs_df.columns,
        **sum_exprs,
    )


def gaps(snapshots_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Find gaps where an appointment is missing from one or more full runs and then reappears."""
    run_numbers_df = broadcast_if_small(
        select_columns(get_full_runs(snapshots_df, runs_df), "run_at", "run_num")
    )
    intervals_df = select_columns(
        attach(sightings(snapshots_df, runs_df), run_numbers_df, ["run_at"], "inner"),
        KEY,
        last_seen_at="run_at",
        back_at=f"lead(run_at) {APPOINTMENT_WINDOW}",
        missed_runs=f"lead(run_num) {APPOINTMENT_WINDOW} - run_num - 1",
    )
    return intervals_df.filter("missed_runs > 0")
