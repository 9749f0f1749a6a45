"""Appointment statuses, SQL predicates and aggregate expressions shared by the reports."""

from slotsync.schema import DELETED

CANCELLED = "Cancelled"
CHECKED_OUT = "Check-Out"
NO_SHOW = "No-Show"

IS_NOT_DELETED = f"confirmation_status IS DISTINCT FROM '{DELETED}'"
OCCUPIES_SLOT = (
    f"{IS_NOT_DELETED} AND confirmation_status IS DISTINCT FROM '{CANCELLED}'"
)
IS_COMPLETED = "done > 0"
IS_NO_SHOW = f"confirmation_status = '{NO_SHOW}'"
WAS_DUE = f"confirmation_status IN ('{CHECKED_OUT}', '{NO_SHOW}')"
WAS_MISSED = f"confirmation_status IN ('{CANCELLED}', '{NO_SHOW}')"
HAS_PATIENT = "patient_id <> ''"
HAS_START = "start_date IS NOT NULL"

COMPLETED_COUNT = f"count_if({IS_COMPLETED})"
TOTAL_HOURS = "coalesce(sum(time_hours), 0)"
DISTINCT_PATIENT_COUNT = "count(DISTINCT nullif(patient_id, ''))"
