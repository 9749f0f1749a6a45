"""Aggregations for monitoring streams. Each function also works on a batch DataFrame."""

from pyspark.sql import DataFrame

from slotsync.functions.calendar import floor_to_minutes, epoch_microseconds
from slotsync.functions.cells import plain_id, read_time
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.filters import filter_nonempty_keys
from slotsync.operators.intervals import time_bin_index
from slotsync.reports import terms
from slotsync.schema import KEY

VERSION_KEY = (KEY, "last_modified_date")
PERIOD_KEY = ("period_start",)
BURST_KEY = ("provider", "cell")

SESSION_GAP_MINUTES = 30


def aggregate_source_versions(snapshots: DataFrame) -> DataFrame:
    """Return the first and last fetch times for each appointment and modification time."""
    parsed = select_columns(
        snapshots,
        "fetched_at",
        appt_id=plain_id(KEY),
        last_modified_date=read_time("last_modified_date"),
    )
    return aggregate(
        filter_nonempty_keys(parsed, KEY),
        VERSION_KEY,
        first_fetched_at="min(fetched_at)",
        last_fetched_at="max(fetched_at)",
    )


def aggregate_fetch_quality(
    snapshots: DataFrame, period_minutes: int = 10
) -> DataFrame:
    """Count fetched rows and each type of data quality issue per tumbling window of fetch time."""
    parsed = select_columns(
        snapshots,
        period_start=floor_to_minutes("fetched_at", period_minutes),
        appt_id=plain_id(KEY),
        start_date=read_time("start_date"),
        end_date=read_time("end_date"),
    )
    return aggregate(
        parsed,
        PERIOD_KEY,
        fetched_rows="count(1)",
        missing_ids=f"count_if({KEY} IS NULL)",
        bad_starts="count_if(start_date IS NULL)",
        negative_durations="count_if(end_date < start_date)",
    )


def aggregate_edit_bursts(
    changes: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate each provider's edits into time bins as wide as the session gap.

    All edits in a bin belong to the same session. Unlike full sessions, bins allow partial
    aggregation before the shuffle, spread skewed providers across tasks, and never need retraction.
    """
    edits = changes.filter("provider <> '' AND last_modified_date IS NOT NULL")
    bin_index = time_bin_index(
        epoch_microseconds("last_modified_date"), gap_minutes * 60_000_000
    )
    return aggregate(
        with_column_exprs(edits, cell=bin_index),
        BURST_KEY,
        first_edit="min(last_modified_date)",
        last_edit="max(last_modified_date)",
        edits="count(1)",
        cancellations=f"count_if(confirmation_status = '{terms.CANCELLED}')",
    )


def sessionize_edits(
    bursts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge stored bursts into sessions separated by more than ``gap_minutes`` of inactivity."""
    window_spec = "OVER (PARTITION BY provider ORDER BY cell)"
    exceeds_gap = (
        f"first_edit > lag(last_edit) {window_spec} + INTERVAL '{gap_minutes}' MINUTE"
    )
    sessionized = with_column_exprs(
        with_column_exprs(bursts, paused=exceeds_gap),
        session=f"count_if(paused) {window_spec}",
    )
    return aggregate(
        sessionized,
        ["provider", "session"],
        first_edit="min(first_edit)",
        last_edit="max(last_edit)",
        edits="sum(edits)",
        cancellations="sum(cancellations)",
    ).drop("session")
