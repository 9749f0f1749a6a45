"""Tests for the CLI, from spreadsheet import to export. All spreadsheet data is synthetic."""

import csv
from pathlib import Path

from slotsync.catalog import get_all_jobs
from slotsync.cli import main
from slotsync.plans.sync import Destinations
from slotsync.sinks.table import Table
from tests.rows import add_file, at, values, write_tables

SHEETS = {
    "master_catalog": "Reason,Service,Status,Active\nIntake,Consult,Seen,1\n",
    "patients": "ID,Name,PrimaryInsurancePolicyCompanyName\n10,Ann,Acme\n",
    "insurers": "CaseName,InsuranceID\nAcme,100\n",
    "appt_mirror": "ID,StartDate,ConfirmationStatus,Remark\n7,12/20/2024,Scheduled,call first\n",
}
FETCHED_ROW = {
    "appt_id": "8",
    "confirmation_status": "seen",
    "patient_id": "10",
    "appointment_reason": "intake",
    "start_date": "27.12.2024",
}


def test_list_prints_all_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_applies_setting_overrides(spark, small_dir, tmp_path):
    output = str(tmp_path / "slices")
    window_args = ["--months-back", "0", "--months-forward", "0"]
    assert (
        main(
            [
                "run",
                "slice_coverage",
                "--data-dir",
                small_dir,
                "--output",
                output,
                *window_args,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).filter("slice_date <> date(run_at)").isEmpty()


def test_run_rejects_settings_unused_by_job(spark, small_dir):
    assert (
        main(["run", "payer_mix", "--data-dir", small_dir, "--clock", "2024-01-01"])
        == 1
    )


def test_import_sync_and_export_end_to_end(spark, tmp_path, capsys):
    data_args = ["--data-dir", str(tmp_path / "data")]
    state_args = ["--state", str(tmp_path / "state")]
    for name, content in SHEETS.items():
        (tmp_path / f"{name}.csv").write_text(content)
        assert (
            main(["import-sheet", name, str(tmp_path / f"{name}.csv"), *data_args]) == 0
        )
    add_file(data_args[1], "appt_extract", [FETCHED_ROW])

    sync_args = [
        "sync",
        *data_args,
        *state_args,
        "--clock",
        "2024-12-16T06:00",
        "--look-back-days",
        "all",
    ]
    sync_args += ["--time-format", "d.M.yyyy", "--week-start-day", "Monday"]
    assert main(sync_args) == 1
    assert (
        main(
            [
                "init",
                *state_args,
                "--mirror-files",
                f"{data_args[1]}/appt_mirror.parquet",
            ]
        )
        == 0
    )
    assert main(sync_args) == 0
    assert values(
        Destinations.at(spark, state_args[1]).warehouse.target.read(), "appt_id"
    ) == ["7", "8"]

    assert main(["clean-up", *state_args, "--bucket-target"]) == 0
    assert main(["publish", *state_args, "--table", "appointments"]) == 0
    assert values(spark.table("appointments"), "appt_id", "week_date") == [
        ("7", None),
        ("8", "12/23-12/29/24"),
    ]

    assert (
        main(["export", *state_args, "--to", str(tmp_path / "export"), "--files", "1"])
        == 0
    )
    (file,) = Path(capsys.readouterr().out.strip().removeprefix("file:")).glob("*.csv")
    columns = ("ID", "ConfirmationStatus", "Service", "Done", "CaseNameID", "Remark")
    assert [
        [row[name] for name in columns]
        for row in csv.DictReader(file.read_text().splitlines())
    ] == [
        ["7", "Deleted", "", "0", "", "call first"],
        ["8", "Seen", "Consult", "1", "100", ""],
    ]


def test_follow_processes_new_runs_incrementally(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    state_dir = str(tmp_path / "state")
    assert main(["init", "--state", state_dir]) == 0
    for day, status in [("2024-12-16", "booked"), ("2024-12-17", "seen")]:
        add_file(
            data_dir,
            "appt_snapshots",
            [FETCHED_ROW | {"run_at": at(day), "confirmation_status": status}],
        )
        add_file(data_dir, "sync_runs", [(at(day), at(day), "complete")])
        assert main(["follow", "--data-dir", data_dir, "--state", state_dir]) == 0
    feed_df = Table(spark, f"{state_dir}/feed").read()
    assert values(feed_df, "confirmation_status", "change_type") == [
        ("Booked", "new"),
        ("Seen", "changed"),
    ]
