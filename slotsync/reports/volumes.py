"""Volume reports: appointments, visits and hours aggregated over the business calendar.

All window functions here run on data pre-aggregated by day, week or payer, so window partition
sizes do not depend on how many appointments a location or provider has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.functions.calendar import week_start
from slotsync.functions.sql import literals
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.reports import terms
from slotsync.schema import DELETED

STATUS_COLUMNS = {
    "scheduled": "Scheduled",
    "confirmed": "Confirmed",
    "checked_out": terms.CHECKED_OUT,
    "cancelled": terms.CANCELLED,
    "no_show": terms.NO_SHOW,
    "deleted": DELETED,
}


def summarize_provider_weeks(appointments_df: DataFrame) -> DataFrame:
    """Aggregate appointments, visits, patients and hours by provider and business week."""
    active_df = appointments_df.filter(f"{terms.IS_NOT_DELETED} AND {terms.HAS_START}")
    weekly_df = aggregate(
        with_column_exprs(active_df, week_start=week_start("start_date")),
        ["provider", "week_start"],
        appointments="count(1)",
        completed=terms.COMPLETED_COUNT,
        patients=terms.DISTINCT_PATIENT_COUNT,
        hours=terms.TOTAL_HOURS,
    )
    previous_week_window = """OVER (PARTITION BY provider ORDER BY unix_date(week_start)
        RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"""
    return with_column_exprs(
        weekly_df, previous_week_hours=f"coalesce(sum(hours) {previous_week_window}, 0)"
    )


def build_service_rollup(appointments_df: DataFrame) -> DataFrame:
    """Roll up totals by month, location and service; ``grain`` is each row's aggregation level."""
    dimensions = ["month_date", "location_name", "service"]
    measures = {
        "appointments": "count(1)",
        "completed": terms.COMPLETED_COUNT,
        "hours": terms.TOTAL_HOURS,
        "patients": terms.DISTINCT_PATIENT_COUNT,
    }
    grain_expr = (
        "array('service', 'location', 'month', 'total')[bit_count(grouping_id())]"
    )
    agg_exprs = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"grain": grain_expr, **measures}.items()
    ]
    rollup_df = (
        appointments_df.filter(terms.IS_NOT_DELETED).rollup(*dimensions).agg(*agg_exprs)
    )
    return select_columns(rollup_df, "grain", *dimensions, *measures)


def build_status_crosstab(appointments_df: DataFrame) -> DataFrame:
    """Compute status counts and the completion rate per location and stored ``week_date``."""
    is_known_status = f"confirmation_status IN ({literals(STATUS_COLUMNS.values())})"
    return aggregate(
        appointments_df,
        ["location_name", "week_date"],
        **{
            column: f"count_if(confirmation_status = '{status}')"
            for column, status in STATUS_COLUMNS.items()
        },
        other_status=f"count(1) - count_if({is_known_status})",
        completion_rate=f"""try_divide(
            count_if({terms.IS_NOT_DELETED} AND {terms.IS_COMPLETED}), count_if({terms.IS_NOT_DELETED}))""",
    )


def compute_payer_shares(appointments_df: DataFrame) -> DataFrame:
    """Compute each payer's share of completed visits and its rank, per location and month."""
    # Older loads stored a missing code as the string 'None'.
    payer_expr = "if(case_name_id IN ('', 'None'), NULL, case_name_id)"
    payer_totals_df = aggregate(
        with_column_exprs(appointments_df.filter(terms.IS_COMPLETED), payer=payer_expr),
        ["location_name", "month_date", "payer"],
        visits="count(1)",
        hours=terms.TOTAL_HOURS,
    )
    partition_clause = "PARTITION BY location_name, month_date"
    return with_column_exprs(
        payer_totals_df,
        share=f"visits / sum(visits) OVER ({partition_clause})",
        payer_rank=f"rank() OVER ({partition_clause} ORDER BY visits DESC)",
    )


def compute_booking_lead_times(appointments_df: DataFrame) -> DataFrame:
    """Compute the distribution of lead times, in weeks, for each booking week."""
    creation_week = week_start("created_date")
    appointment_week = week_start("start_date")
    valid_df = appointments_df.filter(
        f"{terms.IS_NOT_DELETED} AND {terms.HAS_START} AND created_date IS NOT NULL"
    )
    lead_times_df = aggregate(
        with_column_exprs(
            valid_df,
            creation_week=creation_week,
            weeks_ahead=f"int(date_diff({appointment_week}, {creation_week}) DIV 7)",
        ),
        ["creation_week", "weeks_ahead"],
        bookings="count(1)",
        completed=terms.COMPLETED_COUNT,
    )
    running_total = (
        "sum(bookings) OVER (PARTITION BY creation_week ORDER BY weeks_ahead)"
    )
    return with_column_exprs(
        lead_times_df,
        cumulative_share=f"{running_total} / sum(bookings) OVER (PARTITION BY creation_week)",
    )


def compute_no_show_rates(appointments_df: DataFrame) -> DataFrame:
    """Compute no-show counts and the rolling 28-day rate per location and day with due visits."""
    due_df = appointments_df.filter(f"{terms.WAS_DUE} AND {terms.HAS_START}")
    daily_df = aggregate(
        with_column_exprs(due_df, visit_day="cast(start_date AS date)"),
        ["location_name", "visit_day"],
        due="count(1)",
        no_shows=f"count_if({terms.IS_NO_SHOW})",
    )
    rolling_window = "OVER (PARTITION BY location_name ORDER BY unix_date(visit_day) RANGE 27 PRECEDING)"
    rolling_df = with_column_exprs(
        daily_df,
        due_28d=f"sum(due) {rolling_window}",
        no_shows_28d=f"sum(no_shows) {rolling_window}",
    )
    return with_column_exprs(rolling_df, rate_28d="no_shows_28d / due_28d")
