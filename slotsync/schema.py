"""Schemas for the appointment record and every input table."""

from collections.abc import Iterable, Mapping

from slotsync.functions.sql import quoted

Columns = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""

KEY = "appt_id"
DELETED = "Deleted"

# Maps each source field from the scheduling service to its XML element name.
SOURCE_ELEMENTS = {
    "appt_id": "ID",
    "confirmation_status": "ConfirmationStatus",
    "created_date": "CreatedDate",
    "last_modified_date": "LastModifiedDate",
    "location_name": "ServiceLocationName",
    "patient_id": "PatientID",
    "patient_full_name": "PatientFullName",
    "patient_case_id": "PatientCaseID",
    "patient_case_name": "PatientCaseName",
    "payer_scenario": "PatientCasePayerScenario",
    "start_date": "StartDate",
    "end_date": "EndDate",
    "appointment_reason": "AppointmentReason1",
    "provider": "ResourceName1",
}

# The published record schema: source fields followed by derived columns.
RECORD_SCHEMA = {
    "appt_id": "string",
    "confirmation_status": "string",
    "created_date": "timestamp_ntz",
    "last_modified_date": "timestamp_ntz",
    "location_name": "string",
    "patient_id": "string",
    "patient_full_name": "string",
    "patient_case_id": "string",
    "patient_case_name": "string",
    "payer_scenario": "string",
    "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
    "appointment_reason": "string",
    "provider": "string",
    "service": "string",
    "done": "int",
    "start_only_date": "date",
    "week_date": "string",
    "month_date": "string",
    "month_num": "int",
    "week_num": "int",
    "time_hours": "double",
    "creation_week_date": "string",
    "case_name_id": "string",
}

SOURCE_FIELDS = tuple(SOURCE_ELEMENTS)
ID_COLUMNS = ("appt_id", "patient_id", "patient_case_id", "case_name_id")
TIME_COLUMNS = ("created_date", "last_modified_date", "start_date", "end_date")

# All non-key columns.
VALUES = {name: dtype for name, dtype in RECORD_SCHEMA.items() if name != KEY}

# The warehouse merge updates a row only when one of these columns differs.
MERGE_COMPARE_COLUMNS = {
    name: dtype
    for name, dtype in VALUES.items()
    if name not in ("patient_case_id", "case_name_id")
}

# Sort columns for versions of an appointment; the highest values mark the latest version.
VERSION_ORDER = ("last_modified_date", "start_date")


def string_schema(names: Iterable[str]) -> dict[str, str]:
    """Build a schema in which every named column is a string."""
    return dict.fromkeys(names, "string")


def to_ddl(schema: Columns) -> str:
    """Convert a schema to the DDL string accepted by Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


MIRROR_SCHEMA = {"row_num": "bigint", **string_schema(RECORD_SCHEMA)}

TABLE_SCHEMAS: dict[str, Columns] = {
    "api_responses": {
        "response_id": "bigint",
        "request_id": "bigint",
        "slice_date": "date",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "appt_extract": {
        "fetch_seq": "bigint",
        "slice_date": "date",
        **string_schema(SOURCE_FIELDS),
    },
    "appt_snapshots": {
        "fetch_seq": "bigint",
        "run_at": "timestamp_ntz",
        "fetched_at": "timestamp_ntz",
        "slice_date": "date",
        **string_schema(SOURCE_FIELDS),
    },
    "sync_runs": {
        "run_at": "timestamp_ntz",
        "landed_at": "timestamp_ntz",
        "outcome": "string",
    },
    "appt_mirror": {**MIRROR_SCHEMA, "stray": "string"},
    "appt_staging": {"load_seq": "bigint", **RECORD_SCHEMA},
    "appt_target": RECORD_SCHEMA,
    "master_catalog": {
        "row_num": "bigint",
        **string_schema(["reason", "service", "status", "active"]),
    },
    "patients": {
        "row_num": "bigint",
        **string_schema(["patient_id", "primary_insurer"]),
    },
    "insurers": {"row_num": "bigint", **string_schema(["case_name", "insurance_id"])},
    "appt_archive": {
        "fetch_seq": "bigint",
        "run_at": "timestamp_ntz",
        "slice_date": "date",
        **string_schema(["appt_id", "confirmation_status", "start_date"]),
    },
    "patient_signups": {
        "signup_seq": "bigint",
        **string_schema(
            [
                "patient_id",
                "patient_full_name",
                "patient_case_id",
                "patient_case_name",
                "provider",
            ]
        ),
    },
}

# Maps each sheet's staff-facing headers to column names.
SHEET_HEADERS = {
    "appt_mirror": {
        **{
            element: name
            for name, element in SOURCE_ELEMENTS.items()
            if name != "provider"
        },
        "Provider": "provider",
        "Service": "service",
        "Done": "done",
        "StartOnlyDate": "start_only_date",
        "WeekDate": "week_date",
        "MonthDate": "month_date",
        "Month": "month_num",
        "Week": "week_num",
        "Time": "time_hours",
        "CreationWeekDate": "creation_week_date",
        "CaseNameID": "case_name_id",
    },
    "master_catalog": {
        "Reason": "reason",
        "Service": "service",
        "Status": "status",
        "Active": "active",
    },
    "patients": {
        "ID": "patient_id",
        "PrimaryInsurancePolicyCompanyName": "primary_insurer",
    },
    "insurers": {"CaseName": "case_name", "InsuranceID": "insurance_id"},
}
