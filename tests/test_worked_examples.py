"""Tests for audit, history and report jobs on small synthetic inputs with hand-computed results."""

from datetime import date, timedelta

import pytest

from slotsync.catalog import get_all_jobs
from tests.comparison import assert_same_rows
from tests.rows import at, write_tables

day = date.fromisoformat
RUNS = [at("2024-12-16 06:00") + timedelta(days=days) for days in range(5)]
FIRST, SECOND, FAILED, THIRD, FOURTH = RUNS
MANIFESTS = [
    (run_at, run_at, "failed" if run_at == FAILED else "complete") for run_at in RUNS
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on only the given tables and collects the result."""
    return lambda job, **tables: get_all_jobs()[job](
        spark, write_tables(tmp_path, **tables)
    ).collect()


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def target(columns, *rows):
    """Build warehouse rows with IDs a, b, c and so on. Timestamps may be given as ISO strings."""
    return [
        {"appt_id": chr(ord("a") + index)}
        | {
            column: (
                at(value)
                if value and column.endswith("_date") and value[:2] == "20"
                else value
            )
            for column, value in row.items()
        }
        for index, row in enumerate(table(columns, *rows))
    ]


def test_load_lookups_logs_row_count_per_sheet(run, caplog):
    caplog.set_level("INFO", "slotsync")
    run("load_lookups", master_catalog=[{}], patients=[{}, {}], insurers=[{}, {}, {}])
    for sheet, row_count in [("master_catalog", 1), ("patients", 2), ("insurers", 3)]:
        assert f"{sheet} has {row_count} rows" in caplog.text


def test_quality_rules(run):
    mirror = table(
        "done month_num time_hours week_date start_date",
        ("1.0", "12", "0", "12/27-01/02/25", "12/30/2024"),
        (None, "12.5", "-0.1", "12/27-01/02/25\n", "junk"),
        ("2", None, None, "", "1/1/2025"),
    )
    expected = [
        ("done_binary", 2, 3),
        ("month_range", 1, 3),
        ("time_negative", 1, 3),
        ("week_format", 1, 3),
        ("month_matches_start", 1, 4),
    ]
    assert_same_rows(run("quality_rules", appt_mirror=mirror), expected)


def test_declared_type_check(run):
    mirror = table(
        "done month_date", ("11.0", "12/24"), ("0.5", "12/1/2024"), ("     ", None)
    )
    profile = {
        row[0]: row[1:] for row in run("declared_type_check", appt_mirror=mirror)
    }
    assert profile["done"] == ("integer", 1, 1, 2, 5)
    assert profile["month_date"] == ("date", 1, 1, 2, 9)
    assert profile["stray"] == ("string", 3, 0, 0, 0)


def test_extract_time_warnings(run):
    slice_date = day("2024-11-16")
    nine_am = "2024-11-20 09:00"
    extract = table(
        "slice_date created_date last_modified_date start_date end_date",
        (slice_date, " ", nine_am, nine_am, nine_am),
        (slice_date, "2/30/2024", nine_am, nine_am, "11/20/2024 8:59"),
    )
    expected = [
        (slice_date, "created_date", 2, 1),
        (slice_date, "negative_duration", 1, 0),
    ]
    assert_same_rows(run("extract_time_warnings", appt_extract=extract), expected)


def test_unmapped_values(run):
    extract = table(
        "confirmation_status appointment_reason patient_case_name",
        ("check - out", "follow up", "acme"),
        ("held", "Follow Up ", "-"),
        (None, "intake", None),
    )
    catalog = table(
        "reason service", ("follow up", "x"), (" follow up", "x"), ("Intake", "")
    )
    insurers = table("case_name", ("Acme",))
    assert_same_rows(
        run(
            "unmapped_values",
            appt_extract=extract,
            master_catalog=catalog,
            insurers=insurers,
        ),
        [
            ("done", "Held", 1, None),
            ("service", "Follow Up", 2, " follow up"),
            ("insurer", "Selfpay", 1, None),
        ],
    )


def test_payer_name_suggestions_allow_edit_distance_up_to_three(run):
    names = ["Acme", " ACME", " ACME", "Acme123", "Acme1234", "Acma", ""]
    records = target("patient_case_name", *zip(names))
    insurers = table("case_name", ("Acmi",), ("Acme",))
    assert_same_rows(
        run("payer_name_suggestions", appt_target=records, insurers=insurers),
        [
            (" ACME", 2, "Acme", 0),
            ("Acme123", 1, "Acme", 3),
            ("Acme1234", 1, None, None),
            ("Acma", 1, "Acme", 1),
        ],
    )


def test_duplicate_id_conflicts(run):
    extract = table(
        "appt_id last_modified_date provider",
        ("1", "2024-12-02", "dr. a"),
        ("1.0", "12/2/2024", "Dr. A "),
        ("1", None, None),
        ("2", "2024-12-02", "x"),
        ("2", "2024-12-02", "X"),
    )
    expected = [("1", 2, 4, 2, True, "last_modified_date,provider")]
    assert_same_rows(run("duplicate_id_conflicts", appt_extract=extract), expected)


def test_patient_lookup_audit(run):
    records = target(
        "patient_id patient_case_name",
        *[
            ("010", " ACME"),
            ("10", "Selfpay"),
            ("10", "Bolt"),
            ("11", "Acme"),
            ("12", "Bolt"),
        ],
        ("x", "Bolt"),
    )
    patients = table(
        "patient_id primary_insurer", ("10", "Bolt"), ("10.0", "Acme"), ("11", "Acme")
    )
    assert_same_rows(
        run("patient_lookup_audit", appt_target=records, patients=patients),
        [("10", 3, 2, "Acme", 1), ("12", 1, 0, None, 0)],
    )


def test_warehouse_mirror_drift(run):
    columns = "appt_id confirmation_status provider time_hours"
    mirror = table(
        columns,
        ("a", "Old copy", None, None),
        ("a", None, None, "1.0000005"),
        ("b", "Deleted", None, None),
        ("c", None, None, "1.00001"),
        ("m", None, None, None),
    )
    records = table(
        columns,
        ("a", "", "", 1.0),
        ("b", None, "", None),
        ("c", None, "None", 1.0),
        ("t", None, None, None),
    )
    assert_same_rows(
        run("warehouse_mirror_drift", appt_mirror=mirror, appt_target=records),
        [
            ("b", "missed_deletion", "confirmation_status"),
            ("c", "different", "provider,time_hours"),
            ("m", "only_mirror", None),
            ("t", "only_target", None),
        ],
    )


def test_deletion_rate_check(run):
    mirror = table(
        "appt_id location_name start_date confirmation_status",
        ("1", "", "2024-11-16 00:00", None),
        ("2", None, "2024-11-23 23:59", "Scheduled"),
        ("3", None, "2024-11-20", "Deleted"),
        ("4", "North", "2025-02-16 00:00", None),
        ("5", "North", "2025-02-16 00:01", None),
    )
    assert_same_rows(
        run(
            "deletion_rate_check", appt_mirror=mirror, appt_extract=[{"appt_id": "1.0"}]
        ),
        [(None, day("2024-11-16"), 2, 1, 0.5), ("North", day("2025-02-12"), 1, 1, 1.0)],
    )


def test_delta_cell_changes(run):
    mirror = table(
        "appt_id start_date end_date done time_hours",
        ("1", None, "junk", "0", None),
        ("2", "12/20/2024", None, "1", "0.5"),
    )
    extract = table("appt_id end_date", ("1", "12/20/2024 9:30"), ("3", None))
    assert_same_rows(
        run("delta_cell_changes", appt_mirror=mirror, appt_extract=extract),
        [
            ("1", "end_date", "changed", None, "2024-12-20 09:30:00"),
            ("2", "confirmation_status", "deleted", None, "Deleted"),
            ("2", "done", "deleted", "1", "0"),
            ("2", "time_hours", "deleted", "0.500000", "0.000000"),
        ],
    )


@pytest.fixture
def changes_and_returns():
    """Snapshots where an appointment changes, misses a run, then reverts to its original values."""
    snapshots = table(
        "run_at appt_id confirmation_status start_date",
        (FIRST, "1", "overtaken", None),
        (FIRST, "1.0", "booked", "2025-01-01"),
        (SECOND, "1", None, "2025-01-02"),
        (FAILED, "1", "ignored", "2025-01-03"),
        (THIRD, None, "without an id", None),
        (FOURTH, "1", "BOOKED ", "1/1/2025"),
        (FIRST, "2", "booked", "junk"),
        (SECOND, "2", "booked", None),
    )
    return {"appt_snapshots": snapshots, "sync_runs": MANIFESTS}


def test_appointment_history_treats_reverted_values_as_new_version(
    run, changes_and_returns
):
    assert_same_rows(
        run("appointment_history", **changes_and_returns),
        [
            ("1", 1, "Booked", None, at("2025-01-01"), None, FIRST, SECOND, 1),
            ("1", 2, None, None, at("2025-01-02"), None, SECOND, FOURTH, 1),
            ("1", 3, "Booked", None, at("2025-01-01"), None, FOURTH, None, 1),
            ("2", 1, "Booked", None, None, None, FIRST, None, 2),
        ],
    )


def test_status_transitions(run, changes_and_returns):
    assert_same_rows(
        run("status_transitions", **changes_and_returns),
        [
            ("Booked", None, 1, 1, 1, 0.5),
            ("Booked", "Booked", 1, 1, 0, 0.5),
            (None, "Booked", 1, 1, 1, 1.0),
        ],
    )


def test_reappearing_appointments_ignore_failed_runs(run, changes_and_returns):
    actual = run("reappearing_appointments", **changes_and_returns)
    assert_same_rows(actual, [("1", SECOND, FOURTH, 1)])


def test_status_before_start_includes_24_hour_boundary(run, changes_and_returns):
    boundary = SECOND + timedelta(hours=24)
    records = table(
        "appt_id start_date", ("1", boundary), ("2", boundary - timedelta(seconds=1))
    )
    assert_same_rows(
        run("status_before_start", appt_target=records, **changes_and_returns),
        [
            ("1", boundary, SECOND, None, at("2025-01-02")),
            ("2", boundary - timedelta(seconds=1), FIRST, "Booked", None),
        ],
    )


def test_snapshot_churn(run):
    snapshots = table(
        "run_at appt_id start_date",
        (FIRST, "kept", None),
        (FIRST, "left behind", "2024-11-16 23:59"),
        (FIRST, "vanished", "2024-11-17 00:00"),
        (FIRST, "unreadable", "junk"),
        (SECOND, "kept", None),
        (SECOND, "added", None),
    )
    actual = run("snapshot_churn", appt_snapshots=snapshots, sync_runs=MANIFESTS)
    assert_same_rows(actual, [(SECOND, FIRST, 1, 1, 1, 2)])


def test_late_and_silent_changes(run):
    modified_by_id = {
        "1": None,
        "2": "2024-12-06 23:59",
        "3": "2024-12-07",
        "4": "2024-12-07 00:01",
    }
    snapshots = table(
        "run_at appt_id provider last_modified_date",
        *[
            (FIRST, appt_id, "A", "2024-12-07")
            for appt_id in [*modified_by_id, "cleared"]
        ],
        *[
            (SECOND, appt_id, "B", modified_at)
            for appt_id, modified_at in modified_by_id.items()
        ],
        (SECOND, "cleared", None, None),
    )
    previous_modified_at = at("2024-12-07")
    assert_same_rows(
        run("late_and_silent_changes", appt_snapshots=snapshots, sync_runs=MANIFESTS),
        [
            ("1", SECOND, None, previous_modified_at, "no_stamp"),
            ("2", SECOND, at("2024-12-06 23:59"), previous_modified_at, "too_old"),
            ("3", SECOND, previous_modified_at, previous_modified_at, "not_advanced"),
        ],
    )


def test_weekly_provider_hours(run):
    records = target(
        "provider start_date confirmation_status done time_hours patient_id",
        (None, "2024-12-12 23:59", None, 2, 1.5, "1"),
        (None, "2024-12-13 00:00", None, 0, None, ""),
        (None, "2024-12-13 09:00", "Deleted", 1, 9.0, "2"),
        ("", "2024-12-13 09:00", None, 1, 1.0, "1"),
    )
    assert_same_rows(
        run("weekly_provider_hours", appt_target=records),
        [
            (None, day("2024-12-06"), 1, 1, 1, 1.5, 0.0),
            (None, day("2024-12-13"), 1, 0, 0, 0.0, 1.5),
            ("", day("2024-12-13"), 1, 1, 1, 1.0, 0.0),
        ],
    )


def test_monthly_service_rollup_distinguishes_nulls_empty_strings_and_subtotals(run):
    records = target(
        "month_date service done time_hours patient_id",
        ("12/24", None, 1, 1.0, "1"),
        ("12/24", "", None, None, "1"),
    )
    assert_same_rows(
        run("monthly_service_rollup", appt_target=records),
        [
            ("service", "12/24", None, None, 1, 1, 1.0, 1),
            ("service", "12/24", None, "", 1, 0, 0.0, 1),
            ("location", "12/24", None, None, 2, 1, 1.0, 1),
            ("month", "12/24", None, None, 2, 1, 1.0, 1),
            ("total", None, None, None, 2, 1, 1.0, 1),
        ],
    )


def test_weekly_status_counts(run):
    records = target(
        "location_name confirmation_status done",
        *[
            (None, "Check-Out", 1),
            (None, "check-out", 0),
            (None, None, None),
            (None, "No-Show", 0),
        ],
        *[(None, "Deleted", 1), ("", "Deleted", 0)],
    )
    assert_same_rows(
        run("weekly_status_counts", appt_target=records),
        [
            (None, None, 0, 0, 1, 0, 1, 1, 2, 0.25),
            ("", None, 0, 0, 0, 0, 0, 1, 0, None),
        ],
    )


def test_payer_mix_assigns_same_rank_to_ties(run):
    payers = [("None", 1), ("", 2), ("7", 1), ("7", 1), ("8", 1), ("9", 0)]
    assert_same_rows(
        run("payer_mix", appt_target=target("case_name_id done", *payers)),
        [
            (None, None, None, 2, 0.0, 0.4, 1),
            (None, None, "7", 2, 0.0, 0.4, 1),
            (None, None, "8", 1, 0.0, 0.2, 3),
        ],
    )


def test_booking_cohorts(run):
    starts = ["2024-12-05 23:59", "2024-12-06", "2024-12-12 23:59", "2024-12-13", None]
    records = target(
        "created_date start_date done", *[("2024-12-12", start, 1) for start in starts]
    )
    week = day("2024-12-06")
    assert_same_rows(
        run("booking_cohorts", appt_target=records),
        [(week, -1, 1, 1, 0.25), (week, 0, 2, 2, 0.75), (week, 1, 1, 1, 1.0)],
    )


def test_no_show_trend_uses_28_day_rolling_window(run):
    records = target(
        "start_date confirmation_status",
        ("2024-03-01", "No-Show"),
        ("2024-03-28 23:00", "Check-Out"),
        ("2024-03-29", "Check-Out"),
        ("2024-03-30", "Cancelled"),
    )
    assert_same_rows(
        run("no_show_trend", appt_target=records),
        [
            (None, day("2024-03-01"), 1, 1, 1, 1, 1.0),
            (None, day("2024-03-28"), 1, 0, 2, 1, 0.5),
            (None, day("2024-03-29"), 1, 0, 2, 0, 0.0),
        ],
    )


@pytest.fixture
def one_busy_day():
    return target(
        "provider start_date end_date confirmation_status",
        ("A", "2024-03-01 09:00", "2024-03-01 10:00", None),
        ("A", "2024-03-01 10:00", "2024-03-01 11:00", None),
        ("A", "2024-03-01 10:59:30", "2024-03-01 11:30", "No-Show"),
        ("A", "2024-03-01 09:00", "2024-03-01 12:00", "Cancelled"),
        ("A", "2024-03-01 23:00", "2024-03-02 01:00", None),
        ("A", "2024-03-02 00:30", "2024-03-02 00:45", None),
        ("", "2024-03-01 09:00", "2024-03-01 10:00", None),
    )


def test_provider_double_bookings_exclude_back_to_back_appointments(run, one_busy_day):
    assert_same_rows(
        run("provider_double_bookings", appt_target=one_busy_day),
        [
            ("b", "c", "A", at("2024-03-01 10:59:30"), 0.5),
            ("e", "f", "A", at("2024-03-02 00:30"), 15.0),
        ],
    )


def test_provider_day_utilization(run, one_busy_day):
    assert_same_rows(
        run("provider_day_utilization", appt_target=one_busy_day),
        [
            ("A", day("2024-03-01"), 4, 270.5, 270.0, 960.0, 2),
            ("A", day("2024-03-02"), 1, 15.0, 15.0, 15.0, 1),
        ],
    )


def test_care_episodes_allow_gaps_up_to_60_days(run):
    starts = [
        "2024-01-01 08:00",
        "2024-03-01 23:00",
        "2024-05-01 00:00",
        "2024-05-01 00:00",
    ]
    records = target(
        "patient_id done time_hours start_date provider",
        *[
            ("1", 1, 0.5, start, provider)
            for start, provider in zip(starts, ["A", "B", "A", ""])
        ],
    )
    assert_same_rows(
        run("care_episodes", appt_target=records),
        [
            ("1", 1, *map(at, starts[:2]), 2, 2, 1.0),
            ("1", 2, *map(at, starts[2:]), 2, 1, 1.0),
        ],
    )


def test_patient_retention_counts_calendar_months(run):
    records = target(
        "patient_id done start_date",
        *[("1", 1, "2024-01-31"), ("1", 1, "2024-02-01"), ("1", 1, "2024-02-29")],
        *[("2", 1, "2024-01-01"), ("2", 0, "2024-02-01"), ("", 1, "2024-01-01")],
    )
    cohort = day("2024-01-01")
    expected = [(cohort, 0, 2, 2, 1.0), (cohort, 1, 1, 2, 0.5)]
    assert_same_rows(run("patient_retention", appt_target=records), expected)


def test_patients_are_due_for_recall_after_more_than_90_days(run):
    records = target(
        "patient_id done start_date provider confirmation_status",
        ("90", 1, "2024-09-17 00:00", "A", None),
        ("91", 1, "2024-09-16 23:00", "B", None),
        ("91", 1, "2024-09-16 23:00", "A", None),
        ("91", 0, "2025-01-01", "A", "Cancelled"),
        ("booked", 1, "2024-01-01", "A", None),
        ("booked", 0, "2024-12-16 06:00", "A", None),
    )
    actual = run(
        "patients_due_for_recall", appt_target=records, patients=[(2, "091", "Acme")]
    )
    assert_same_rows(actual, [("91", at("2024-09-16 23:00"), "A", 91, "Acme")])


def test_coverage_groups(run):
    edges = [
        ("9", "x"),
        ("10", "x"),
        ("10", "y"),
        ("2", "y"),
        ("3", ""),
        ("4", ""),
        ("", "x"),
    ]
    connected_rows = [(patient_id, "10", 3, 2) for patient_id in ("9", "10", "2")]
    assert_same_rows(
        run(
            "coverage_groups", appt_target=target("patient_id patient_case_id", *edges)
        ),
        [*connected_rows, ("3", "3", 1, 0), ("4", "4", 1, 0)],
    )


def test_rebooking_chains_allow_gaps_up_to_336_hours(run):
    bookings = [
        ("Cancelled", "2024-01-01", "2024-01-02"),
        ("No-Show", "2024-01-16", "2024-01-17"),
        ("Cancelled", "2024-01-18", "2024-01-19"),
        ("Scheduled", "2024-01-18", "2024-01-18"),
        ("Scheduled", "2024-02-02 00:00:01", None),
    ]
    records = target(
        "patient_id appointment_reason confirmation_status created_date last_modified_date",
        *[("1", "Intake", *booking) for booking in bookings],
    )
    assert_same_rows(
        run("rebooking_chains", appt_target=records),
        [
            ("a", "b", "c", "Cancelled", 2),
            ("b", "c", "c", "Cancelled", 1),
            ("c", None, "c", "Cancelled", 0),
        ],
    )
