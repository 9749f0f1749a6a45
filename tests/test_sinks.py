"""Tests for the warehouse, mirror and text export sinks. All edge-case values are synthetic."""

import csv
from pathlib import Path

import pytest

from slotsync.schema import MIRROR_SCHEMA, RECORD_SCHEMA, string_schema
from slotsync.settings import EXTRACT_RUN_SETTINGS
from slotsync.sinks import jobs, retention
from slotsync.sinks.export import TextExport
from slotsync.sinks.mirror import Mirror, append_with_schema_evolution
from slotsync.sinks.plain_table import ExternalTable
from slotsync.sinks.table import Table
from slotsync.sinks.warehouse import Warehouse
from slotsync.sources.sheets import read_sheet_with_row_numbers
from tests.rows import at, make_df, stored_rows, values, write_tables

RECENT_RECORD = {"appt_id": "1", "last_modified_date": at("2024-12-15")}
EDGE_CASE_CELLS = [
    *(
        "",
        " ",
        " a ",
        ",",
        '"',
        '""',
        'a"b',
        '"a"',
        "\\",
        '\\"',
        "a\\",
        "#x",
        "null",
        "NaN",
        "007",
    ),
    *(
        "\n",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\t",
        "ñ😀",
        "\ufeffa",
        "a\x00b",
        '",\n"',
        "x" * 50_000,
    ),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).create()


@pytest.mark.parametrize("name", ["bad-name", "", "a.b", "../up", "año", "ok\n"])
def test_rejects_invalid_identifiers(spark, warehouse, name):
    for field in ("dataset", "staging_name", "target_name"):
        with pytest.raises(ValueError, match="valid"):
            Warehouse(spark, warehouse.root, **{field: name})
    with pytest.raises(ValueError, match="valid"):
        warehouse.load(name, spark.range(1))


def test_rejects_unknown_write_mode(spark, warehouse):
    with pytest.raises(ValueError, match="write mode"):
        warehouse.load("numbers", spark.range(1), "merge")


def test_publish_requires_staging_table_and_last_modified_date(spark, warehouse):
    records_df = make_df(spark, "appt_staging", [RECENT_RECORD])
    with pytest.raises(FileNotFoundError, match="elsewhere"):
        warehouse_without_staging = Warehouse(
            spark, warehouse.root, staging_name="elsewhere"
        )
        warehouse_without_staging.publish(records_df, EXTRACT_RUN_SETTINGS, "load_seq")
    with pytest.raises(KeyError, match="last_modified_date"):
        warehouse.publish(
            records_df.drop("last_modified_date"), EXTRACT_RUN_SETTINGS, "load_seq"
        )


def test_publish_skips_write_without_recent_rows(spark, warehouse):
    stale_df = make_df(
        spark,
        "appt_staging",
        [RECENT_RECORD | {"last_modified_date": at("2024-12-05 23:59")}],
    )
    assert not warehouse.publish(stale_df, EXTRACT_RUN_SETTINGS, "load_seq")
    assert (warehouse.staging.version, warehouse.target.version) == (1, 1)


def test_staging_is_overwritten_and_merge_is_idempotent(spark, warehouse):
    for appt_id in "12":
        records_df = make_df(
            spark, "appt_staging", [RECENT_RECORD | {"appt_id": appt_id}]
        )
        counts = warehouse.publish(records_df, EXTRACT_RUN_SETTINGS, "load_seq")
        assert (counts["staged"], counts["inserted"], counts["updated"]) == (1, 1, 0)
    assert values(warehouse.staging.read(), "appt_id") == ["2"]
    assert warehouse.merge("load_seq")["rows"] == 0
    assert values(warehouse.target.read(), "appt_id") == ["1", "2"]


def test_changing_only_payer_code_requires_backfill(spark, warehouse):
    warehouse.backfill(make_df(spark, RECORD_SCHEMA, [RECENT_RECORD]))
    recoded_df = make_df(
        spark, "appt_staging", [RECENT_RECORD | {"case_name_id": "100"}]
    )
    assert (
        warehouse.publish(recoded_df, EXTRACT_RUN_SETTINGS, "load_seq")["updated"] == 0
    )
    assert [warehouse.backfill(recoded_df)["updated"] for _ in range(2)] == [1, 0]


def test_upsert_updates_all_duplicates_and_appends_new_keys(spark, tmp_path):
    mirror = Mirror(spark, tmp_path)
    existing_rows = [
        (2, "1.0", "Old", "note"),
        (5, "", "Loose", None),
        (9, " 1", "Older", None),
    ]
    mirror.table.replace(
        make_df(
            spark,
            "row_num bigint, appt_id string, provider string, stray string",
            existing_rows,
        )
    )
    incoming_rows = [
        {"appt_id": appt_id, "provider": name}
        for appt_id, name in ["3A", "1B", "2C", "3D"]
    ]
    counts = mirror.upsert(make_df(spark, "appt_staging", incoming_rows), "load_seq")
    assert (counts["updated"], counts["appended"]) == (2, 2)
    assert values(mirror.read(), "row_num", "appt_id", "provider", "stray") == [
        (2, "1", "B", "note"),
        (5, "", "Loose", None),
        (9, "1", "B", None),
        (10, "2", "C", None),
        (11, "3", "D", None),
    ]


def test_upsert_requires_key_and_writes_only_header_for_empty_input(spark, tmp_path):
    mirror = Mirror(spark, tmp_path)
    with pytest.raises(KeyError, match="appt_id"):
        mirror.upsert(make_df(spark, "load_seq bigint"), "load_seq")
    mirror.upsert(make_df(spark, "appt_staging"), "load_seq")
    assert mirror.table.columns == MIRROR_SCHEMA and mirror.read().isEmpty()


def test_appending_to_an_empty_mirror_starts_below_the_header(spark, tmp_path):
    mirror = Mirror(spark, tmp_path)
    assert (
        mirror.append(
            make_df(spark, "appt_staging", [RECENT_RECORD, RECENT_RECORD]), "load_seq"
        )
        == 2
    )
    assert values(mirror.read(), "row_num", "last_modified_date", "provider") == [
        (2, "12/15/2024 00:00:00", ""),
        (3, "12/15/2024 00:00:00", ""),
    ]


def test_append_evolves_schema_by_name_even_for_empty_input(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(
        make_df(
            spark,
            string_schema(["stray", "provider", "appt_id"]),
            [("note", "Dr. A", "7")],
        )
    )
    append_with_schema_evolution(table, make_df(spark, "appt_staging"))
    assert list(table.columns) == [*RECORD_SCHEMA, "stray", "load_seq"]
    append_with_schema_evolution(
        table, make_df(spark, "appt_staging", [{"appt_id": "8", "done": 1}])
    )
    assert values(table.read(), "appt_id", "provider", "done", "stray") == [
        ("7", "Dr. A", None, "note"),
        ("8", "", "1", None),
    ]


@pytest.mark.parametrize("header", [True, False])
def test_export_round_trips_any_text_and_replaces_previous_output(
    spark, tmp_path, header
):
    export = TextExport(spark, tmp_path)
    export.write(spark.range(50))
    previous_dir = export.folder
    rows = [(cell, cell) for cell in EDGE_CASE_CELLS]
    export.write(
        make_df(spark, "a string, b string", [*rows, (None, None)]).repartition(20),
        header,
    )
    assert values(TextExport(spark, tmp_path).read()) == sorted([*rows, ("", "")])
    assert (
        not export.unused_paths()
        and not Path(previous_dir.removeprefix("file:")).exists()
    )


@pytest.mark.parametrize("chunked", [False, True])
def test_smaller_export_removes_stale_output_but_keeps_unrelated_files(
    spark, tmp_path, chunked
):
    def write_export(df):
        export = TextExport(spark, tmp_path)
        (
            export.write_chunks(df, "id", 2, header=False)
            if chunked
            else export.write(df, False)
        )

    def read_csv_lines():
        return sorted(
            line
            for file in tmp_path.rglob("*.csv")
            for line in file.read_text().split()
        )

    write_export(spark.range(10, 17))
    (tmp_path / "data" / "notes.csv").write_text("foreign")
    with pytest.raises(Exception, match="lost task"):
        write_export(
            spark.range(8).selectExpr(
                "id", "if(id = 7, raise_error('lost task'), 1) AS n"
            )
        )
    assert values(TextExport(spark, tmp_path).read(), "id") == [
        str(n) for n in range(10, 17)
    ]
    write_export(spark.range(3))
    assert read_csv_lines() == ['"0"', '"1"', '"2"', "foreign"]


def test_external_table_keeps_name_and_data_after_failed_write(spark, tmp_path):
    table = ExternalTable(spark, "default.visits", tmp_path)
    table.publish(spark.range(0))
    assert spark.table("visits").columns == ["id"]
    table.publish(spark.range(2))
    with pytest.raises(Exception, match="lost task"):
        table.publish(
            spark.range(8).selectExpr("if(id = 7, raise_error('lost task'), id) id")
        )
    assert values(spark.newSession().sql("SELECT * FROM visits")) == [(0,), (1,)]

    table.publish(spark.range(5, 6))
    assert values(spark.table("visits")) == [(5,)]
    assert len(list((tmp_path / "data").iterdir())) == 1
    with pytest.raises(ValueError, match="other columns"):
        table.publish(make_df(spark, "name string"))
    with pytest.raises(ValueError, match="not published from"):
        ExternalTable(spark, "visits", tmp_path / "elsewhere").publish(spark.range(1))


def test_cleanup_preserves_live_rows_and_is_idempotent(spark, warehouse):
    for provider in ("Dr. A", "Dr. B"):
        staged_df = make_df(
            spark, "appt_staging", [RECENT_RECORD | {"provider": provider}]
        )
        warehouse.publish(staged_df, EXTRACT_RUN_SETTINGS, "load_seq")
    tables = {"staging": warehouse.staging, "target": warehouse.target}
    assert values(
        retention.build_storage_report(tables), "live_rows", "stored_rows"
    ) == [(1, 1), (1, 2)]
    assert len(retention.clean_up(warehouse.target)) == 2
    assert retention.clean_up(warehouse.target) == []
    assert values(warehouse.target.stored_rows(), "provider") == ["Dr. B"]


def test_purge_physically_deletes_inactive_patients(spark, workspace, tmp_path):
    rows_by_table = {
        "appt_target": [{"patient_id": "7", "start_date": at("2024-06-30 23:59")}],
        "appt_mirror": [
            {"patient_id": "007.0", "start_date": "soon"},
            {"patient_id": "8", "start_date": "1/1/2024"},
            {"patient_id": "8", "start_date": "7/1/2024"},
            {"patient_id": "9"},
            {"patient_id": "x7", "start_date": "1/1/2020"},
        ],
        "patients": [{"patient_id": " 7"}, {"patient_id": "10"}],
    }
    tables = {name: Table(spark, tmp_path / name) for name in rows_by_table}
    for name, rows in rows_by_table.items():
        tables[name].replace(make_df(spark, name, rows))
    inactive_df = workspace.save(
        retention.find_inactive_patients(tables, at("2024-07-01"))
    ).rows
    assert values(inactive_df) == [("7", at("2024-06-30 23:59"), 1, 1, 1)]
    assert retention.purge_patients(tables, inactive_df) == []
    stored_df = spark.read.schema("patient_id string").parquet(f"{tmp_path}/*/data/*")
    assert values(stored_df, "patient_id") == ["10", "8", "8", "9", "x7"]
    assert retention.find_inactive_patients(tables, at("2024-07-01")).isEmpty()


def test_compaction_preserves_mirror_schema(spark, workspace, tmp_path):
    mirror = Mirror(spark, tmp_path)
    mirror.table.replace(
        make_df(spark, "appt_mirror", [{"appt_id": "7"}, {"appt_id": "7.0"}])
    )
    assert values(mirror.compact(workspace)) == [(2, 3, 2)]
    assert mirror.table.columns == MIRROR_SCHEMA


def test_compaction_removes_duplicate_and_missing_ids(spark, tmp_path, empty_dir):
    rows = [
        (9, " 7 ", None),
        (3, "7.0", "a"),
        (5, "007", "b"),
        (5, "007", "b"),
        (6, None, "c"),
    ]
    rows += [(7, " ", "d"), (None, "7", "e")]
    compacted_df = jobs.mirror_compaction(
        spark, write_tables(tmp_path, appt_mirror=rows)
    )
    columns = ("new_row_num", "old_row_num", "copies", "appt_id", "confirmation_status")
    assert values(compacted_df, *columns) == [(2, 5, 2, "007", "b"), (3, 9, 3, "7", "")]
    assert jobs.mirror_compaction(spark, empty_dir).isEmpty()


def test_compaction_with_null_row_num_raises_in_ansi_mode_or_drops_row(
    spark, tmp_path, configure
):
    data_dir = write_tables(tmp_path, appt_mirror=[(5, "7"), (None, "unplaced")])
    with pytest.raises(Exception, match="INVALID_ARRAY_INDEX"):
        jobs.mirror_compaction(spark, data_dir)
    configure({"spark.sql.ansi.enabled": "false"})
    assert values(
        jobs.mirror_compaction(spark, data_dir), "new_row_num", "appt_id"
    ) == [(2, "7")]


def test_ordered_export_preserves_row_order(spark, workspace, tmp_path):
    rows = [(7 * index, cell, "x") for index, cell in enumerate(EDGE_CASE_CELLS)]
    export = TextExport(spark, tmp_path)
    export.write_ordered(
        make_df(spark, "at int, a string, b string", rows[::-1]), "at", files=12
    )
    sheet_df = read_sheet_with_row_numbers(workspace, export.folder)
    assert values(sheet_df, "row_num", "a") == list(enumerate(EDGE_CASE_CELLS, start=2))


def test_chunks_are_ordered_files_with_one_header(spark, tmp_path):
    rows = [(seq, f"line\n{seq}") for seq in (50, 2, 10, -3, 40, 7, 9)]
    export = TextExport(spark, tmp_path)
    export.write_chunks(
        make_df(spark, "seq bigint, note string", rows), "seq", chunk_rows=3
    )

    def read_first_column(chunk_num):
        (file,) = Path(export.folder.removeprefix("file:")).glob(
            f"chunk_num={chunk_num}/*.csv"
        )
        with file.open(newline="") as csv_file:
            return [row[0] for row in csv.reader(csv_file)]

    assert [read_first_column(n) for n in (1, 2, 3)] == [
        ["seq", "-3", "2", "7"],
        ["9", "10", "40"],
        ["50"],
    ]
    assert values(export.describe_chunks("seq")) == [
        (1, 1, 3, -3, 7),
        (2, 5, 3, 9, 40),
        (3, 8, 1, 50, 50),
    ]
    assert values(export.read(), "note") == sorted(note for _, note in rows)


def test_chunked_export_includes_all_staged_rows(spark, data_dir):
    load_seqs = sorted(row["load_seq"] for row in stored_rows(data_dir, "appt_staging"))
    chunks = {
        start: load_seqs[start : start + 500] for start in range(0, len(load_seqs), 500)
    }
    assert values(jobs.chunked_export(spark, data_dir)) == [
        (start // 500 + 1, start + 2 if start else 1, len(chunk), chunk[0], chunk[-1])
        for start, chunk in chunks.items()
    ]
