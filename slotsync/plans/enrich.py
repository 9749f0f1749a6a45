"""Derived columns added to each appointment during a sync."""

from pyspark.sql import DataFrame

from slotsync.functions.calendar import (
    WEEK_START_DAY,
    completed_hours,
    month_label,
    week_label,
)
from slotsync.functions.cells import patient_number
from slotsync.operators.columns import with_column_exprs
from slotsync.operators.joins import look_up
from slotsync.schema import DELETED

# The payer name for self-pay patients, the placeholder case name for "no payer", and the
# substring of a payer scenario that indicates self-pay.
SELF_PAYER = "Selfpay"
NO_PAYER = "-"
SELF_PAY_MARKER = "Self"

CALENDAR_COLUMNS = (
    "start_only_date",
    "week_date",
    "month_date",
    "month_num",
    "week_num",
    "creation_week_date",
)


def with_calendar(records: DataFrame, first_day: int = WEEK_START_DAY) -> DataFrame:
    """Set the calendar columns. ``week_num`` is the ISO week, which always starts on Monday."""
    return with_column_exprs(
        records,
        start_only_date="cast(start_date AS date)",
        week_date=week_label("start_date", first_day),
        month_date=month_label("start_date"),
        month_num="month(start_date)",
        week_num="weekofyear(start_date)",
        creation_week_date=week_label("created_date", first_day),
    )


def with_service(records: DataFrame, services: DataFrame) -> DataFrame:
    """Look up ``service`` by appointment reason, falling back to any existing value."""
    joined_df = look_up(records, services, "appointment_reason", "_service")
    service_expr = (
        "coalesce(_service, service)" if "service" in records.columns else "_service"
    )
    return with_column_exprs(joined_df, service=service_expr).drop("_service")


def with_completion(records: DataFrame, done_values: DataFrame) -> DataFrame:
    """Derive ``done``, ``time_hours`` and the ``status_known`` flag from the status lookup."""
    base_df = records.drop("done", "time_hours", "status_known")
    joined_df = look_up(base_df, done_values, "confirmation_status", "_done")
    return with_column_exprs(
        joined_df,
        done="coalesce(_done, 0)",
        time_hours=completed_hours("start_date", "end_date", "_done"),
        status_known="_done IS NOT NULL",
    ).drop("_done")


def with_deletions(records: DataFrame, vanished: str = "false") -> DataFrame:
    """Soft-delete rows matching ``vanished``, and zero ``done`` and hours on all deleted rows."""
    is_deleted = f"{vanished} OR confirmation_status = '{DELETED}'"
    return with_column_exprs(
        records,
        confirmation_status=f"if({is_deleted}, '{DELETED}', confirmation_status)",
        done=f"if({is_deleted}, 0, done)",
        time_hours=f"if({is_deleted}, 0D, time_hours)",
    )


def with_payer(records: DataFrame, patient_insurers: DataFrame) -> DataFrame:
    """Resolve ``patient_case_name`` by precedence: self-pay, booked payer, patient's insurer."""
    joined_df = look_up(
        records, patient_insurers, patient_number("patient_id"), "_insurer"
    )
    case_name_expr = "coalesce(nullif(patient_case_name, ''), _insurer)"
    is_self_pay = f"contains(payer_scenario, '{SELF_PAY_MARKER}') OR {case_name_expr} = '{NO_PAYER}'"
    payer_expr = f"if({is_self_pay}, '{SELF_PAYER}', {case_name_expr})"
    return with_column_exprs(joined_df, patient_case_name=payer_expr).drop("_insurer")


def with_payer_code(records: DataFrame, payer_codes: DataFrame) -> DataFrame:
    """Look up ``case_name_id`` by payer. An unmatched payer resets any existing code to null."""
    return look_up(
        records.drop("case_name_id"), payer_codes, "patient_case_name", "case_name_id"
    )
