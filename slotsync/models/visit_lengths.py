"""Estimation of booked appointment durations."""

from datetime import datetime

from pyspark.sql import DataFrame

from slotsync.functions.calendar import seconds_between
from slotsync.functions.sql import literal
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import look_up
from slotsync.reports import terms
from slotsync.schema import KEY
from slotsync.workspace import Workspace

MAX_MINUTES = 480
DEFAULT_MINUTES = 30.0


def estimate_visit_lengths(
    records: DataFrame, cutoff: datetime, workspace: Workspace
) -> DataFrame:
    """Estimate minutes for appointments that start at or after the cutoff or lack a valid end.

    The estimate is the reason's median duration multiplied by a provider factor: the median
    ratio of that provider's booked durations to the per-reason medians. Unknown reasons fall back
    to the overall median, and unknown providers to a factor of 1.
    """
    minutes_expr = f"{seconds_between('start_date', 'end_date')} / 60"
    with_duration = with_column_exprs(
        records.filter(terms.HAS_START),
        actual_minutes=f"if(end_date > start_date AND {minutes_expr} <= {MAX_MINUTES}, {minutes_expr}, NULL)",
    )
    is_training_row = f"start_date < {literal(cutoff)} AND actual_minutes IS NOT NULL"
    group_cols = ["appointment_reason", "provider", "actual_minutes"]
    training = workspace.save(
        aggregate(
            with_duration.filter(is_training_row), group_cols, bookings="count(1)"
        )
    ).rows

    def build_median_lookup(df: DataFrame, key: str, value_expr: str) -> DataFrame:
        keyed = with_column_exprs(df, lookup_key=key)
        return workspace.save(
            aggregate(keyed, ["lookup_key"], lookup_value=_median(value_expr))
        ).rows

    overall_median = (
        training.selectExpr(_median("actual_minutes")).first()[0] or DEFAULT_MINUTES
    )
    reason_medians = build_median_lookup(
        training, "appointment_reason", "actual_minutes"
    )
    with_baseline = look_up(training, reason_medians, "appointment_reason", "usual")
    provider_factors = build_median_lookup(
        with_baseline, "provider", "actual_minutes / usual"
    )

    to_predict = look_up(
        with_duration.filter(f"NOT ({is_training_row})"),
        reason_medians,
        "appointment_reason",
        "usual",
    )
    return select_columns(
        look_up(to_predict, provider_factors, "provider", "pace"),
        KEY,
        "actual_minutes",
        estimated_minutes=f"coalesce(usual, {literal(overall_median)}) * coalesce(pace, 1)",
    )


def _median(value_expr: str) -> str:
    """Build a weighted median, rounding inputs up to two decimals to bound per-group cardinality."""
    return f"percentile(ceil({value_expr} * 100), 0.5, bookings) / 100"
