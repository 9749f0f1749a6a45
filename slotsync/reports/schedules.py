"""Provider schedule reports: double bookings and daily utilization."""

from pyspark.sql import DataFrame

from slotsync.functions.calendar import seconds_between
from slotsync.operators.columns import with_column_exprs, select_columns
from slotsync.operators.intervals import coverage, find_overlapping_pairs
from slotsync.reports import terms
from slotsync.schema import KEY

_MICROSECONDS_PER_MINUTE = 60_000_000


def bookings(appointments_df: DataFrame) -> DataFrame:
    """Return appointments that occupy a slot and have a provider and a positive duration."""
    bookings_df = appointments_df.filter(
        f"{terms.OCCUPIES_SLOT} AND provider <> '' AND end_date > start_date"
    )
    return select_columns(bookings_df, KEY, "provider", "start_date", "end_date")


def find_double_bookings(appointments_df: DataFrame) -> DataFrame:
    """Find pairs of overlapping bookings per provider. Back-to-back bookings do not overlap."""
    pairs_df = find_overlapping_pairs(
        bookings(appointments_df), ["provider"], KEY, "start_date", "end_date"
    )
    overlap_seconds = seconds_between(
        "later.start_date", "least(earlier.end_date, later.end_date)"
    )
    return select_columns(
        pairs_df,
        first_id=f"least(earlier.{KEY}, later.{KEY})",
        second_id=f"greatest(earlier.{KEY}, later.{KEY})",
        provider="provider",
        overlap_start="later.start_date",
        overlap_minutes=f"{overlap_seconds} / 60",
    )


def compute_daily_utilization(appointments_df: DataFrame) -> DataFrame:
    """Compute booked, busy and span minutes per provider and booking start date."""
    bookings_df = with_column_exprs(
        bookings(appointments_df), work_day="cast(start_date AS date)"
    )
    return select_columns(
        coverage(bookings_df, ["provider", "work_day"], "start_date", "end_date"),
        "provider",
        "work_day",
        bookings="intervals",
        booked_minutes=f"summed / {_MICROSECONDS_PER_MINUTE}",
        busy_minutes=f"covered / {_MICROSECONDS_PER_MINUTE}",
        span_minutes=f"span / {_MICROSECONDS_PER_MINUTE}",
        peak_overlap="int(peak)",
    )
