"""Track changes to appointment values across snapshots."""

from pyspark.sql import DataFrame

from slotsync.functions.sql import struct_of
from slotsync.history.sightings import APPOINTMENT_WINDOW, sightings
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.dedup import get_latest_per_key
from slotsync.schema import KEY

TRACKED_COLUMNS = ("confirmation_status", "provider", "start_date", "end_date")


def versions(snapshots_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each appointment's tracked columns, with validity periods."""
    tracked_struct = struct_of(TRACKED_COLUMNS)
    observations_df = with_column_exprs(
        sightings(snapshots_df, runs_df, *TRACKED_COLUMNS),
        begins=f"NOT {tracked_struct} <=> lag({tracked_struct}) {APPOINTMENT_WINDOW}",
        place=f"row_number() {APPOINTMENT_WINDOW}",
        total=f"count(1) OVER (PARTITION BY {KEY})",
    )
    versions_df = with_column_exprs(
        observations_df.filter("begins"),
        version_num=f"row_number() {APPOINTMENT_WINDOW}",
        valid_from="run_at",
        valid_to=f"lead(run_at) {APPOINTMENT_WINDOW}",
        sightings=f"coalesce(lead(place) {APPOINTMENT_WINDOW}, total + 1) - place",
    )
    return select_columns(
        versions_df,
        KEY,
        "version_num",
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "sightings",
    )


def transitions(snapshots_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Count transitions and reschedules for each pair of consecutive statuses."""
    transitions_df = select_columns(
        sightings(snapshots_df, runs_df, "confirmation_status", "start_date"),
        KEY,
        follows=f"lag(run_at) {APPOINTMENT_WINDOW} IS NOT NULL",
        from_status=f"lag(confirmation_status) {APPOINTMENT_WINDOW}",
        to_status="confirmation_status",
        moved=f"lag(start_date) {APPOINTMENT_WINDOW} <> start_date",
    )
    counts_df = aggregate(
        transitions_df.filter("follows"),
        ["from_status", "to_status"],
        transitions="count(1)",
        appointments=f"count(DISTINCT {KEY})",
        rescheduled="count_if(moved)",
    )
    return with_column_exprs(
        counts_df,
        share="transitions / sum(transitions) OVER (PARTITION BY from_status)",
    )


def find_missed_incremental_changes(
    snapshots_df: DataFrame, runs_df: DataFrame, look_back_days: int = 10
) -> DataFrame:
    """Find changes that an incremental filter on the modification timestamp would miss.

    ``problem`` indicates whether the timestamp is null (``no_stamp``), before the lookback window
    (``too_old``), or no later than in the previous observation (``not_advanced``). Changes to or
    from null are ignored.
    """
    change_condition = " OR ".join(
        f"{name} <> lag({name}) {APPOINTMENT_WINDOW}" for name in TRACKED_COLUMNS
    )
    observations_df = with_column_exprs(
        sightings(snapshots_df, runs_df, *TRACKED_COLUMNS, "last_modified_date"),
        changed=change_condition,
        previous_modified_date=f"lag(last_modified_date) {APPOINTMENT_WINDOW}",
    )
    cutoff = f"cast(date_sub(cast(run_at AS date), {look_back_days}) AS timestamp_ntz)"
    classified_df = select_columns(
        observations_df.filter("changed"),
        KEY,
        "run_at",
        "last_modified_date",
        "previous_modified_date",
        problem=f"""CASE
            WHEN last_modified_date IS NULL THEN 'no_stamp'
            WHEN last_modified_date < {cutoff} THEN 'too_old'
            WHEN last_modified_date <= previous_modified_date THEN 'not_advanced' END""",
    )
    return classified_df.filter("problem IS NOT NULL")


def get_latest_snapshot_before_start(
    appointments_df: DataFrame,
    snapshots_df: DataFrame,
    runs_df: DataFrame,
    notice_hours: int = 24,
) -> DataFrame:
    """Return each appointment's latest observation as of ``notice_hours`` before its start."""
    observations_df = select_columns(
        sightings(snapshots_df, runs_df, "confirmation_status", "start_date"),
        KEY,
        known_at="run_at",
        known_status="confirmation_status",
        known_start="start_date",
    )
    as_of_condition = f"known_at <= start_date - INTERVAL '{notice_hours}' HOUR"
    candidates_df = (
        select_columns(appointments_df, KEY, "start_date")
        .join(observations_df, KEY)
        .filter(as_of_condition)
    )
    return get_latest_per_key(candidates_df, [KEY], ["known_at"])
