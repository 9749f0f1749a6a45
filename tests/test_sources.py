"""Tests for API response parsing, live fetches and file readers. All test data is synthetic."""

import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark import TaskContext

from slotsync.plans.lookups import build_insurer_lookup
from slotsync.settings import RESPONSES_RUN_SETTINGS
from slotsync.sinks.table import Table
from slotsync.sources import jobs
from slotsync.sources.responses import (
    IncompleteFetchError,
    assemble_fetch,
    flatten_records,
    parse_responses,
)
from slotsync.sources.service import fetch_pages, fetch_window
from slotsync.sources.sheets import read_sheet_with_row_numbers, read_sheet
from slotsync.sources.tables import read_table
from tests import plain
from tests.comparison import assert_same_rows
from tests.rows import add_file, make_df, stored_rows, values

DAY = date(2024, 11, 16)
NEXT_DAY = date(2024, 11, 24)


def make_response_xml(*records):
    records_xml = "".join(
        f"<AppointmentData>{record}</AppointmentData>" for record in records
    )
    return f"<Response><Appointments>{records_xml}</Appointments></Response>"


EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " \u00a0\n",
        "timed out",
        "<",
        "<!-- nothing -->",
        "<?xml version='1.0'?>",
    ),
    *(
        "<Response/>",
        " <Response></Response>\n",
        "<Response><Appointments/></Response>",
    ),
    *("<Response/></_envelope>junk", "<Response><_envelope/></Response>"),
    *(
        "<Response>text</Response>",
        "<Response a='1'><Other><ID>1</ID></Other></Response>",
    ),
    *(
        "<response/>",
        "<Fault><Response/></Fault>",
        "<!DOCTYPE html><html><p>x</p></html>",
    ),
    *(
        "<Fault>",
        "<Fault/>",
        "<Fault></Fault>x",
        "<Fault/><Fault/>",
        "<Fault> </Fault>",
    ),
    *("<Response/>x", "x<Response/>", "<Response/><Response/>", "<Response/><Fault/>"),
    *(
        "<Response><a></b></Response>",
        "<Response>&nbsp;</Response>",
        "<Response>&</Response>",
    ),
    *(
        " <?xml version='1.0'?><Response/>",
        "<Response>\x01</Response>",
        "<Response/>\u00a0",
    ),
    "<Response><Response><Appointments><AppointmentData/></Appointments></Response></Response>",
    "<?xml version='1.0' encoding='utf-8'?>\n<!-- a -->"
    + make_response_xml("<ID>1</ID>")
    + "<!-- b -->\n",
    make_response_xml("<ID>1</ID>", "<ID>2</ID>")[:-5],
    make_response_xml(
        "", " ", "<ID/>", "<ID> \u00a0</ID>", "<id>1</id>", "<Other><ID>9</ID></Other>"
    ),
    make_response_xml(
        "<ID kind='x'> 007.0\t</ID><ResourceName1>A &amp; B &#241; <![CDATA[<id>]]></ResourceName1>"
    ),
    make_response_xml(
        "<ID>null</ID><PatientID>&lt; &gt;</PatientID><EndDate>a\n\nb</EndDate>"
    ),
    make_response_xml("<ID>1</ID>", "<ID>2</ID>").replace("><", ">\n  <"),
    make_response_xml("<ID>1</ID>", "<ID>2</ID>").replace(
        "Data><App", "Data></Appointments><Appointments><App"
    ),
]


def test_edge_case_bodies_match_strict_reference_parser(spark):
    parsed_df = parse_responses(
        make_df(spark, "api_responses", [{"body": body} for body in EDGE_CASE_BODIES])
    )
    problems = [problem for _, problem in values(parsed_df, "response_id", "problem")]
    assert dict(zip(EDGE_CASE_BODIES, problems)) == {
        body: plain.get_response_problem(body) for body in EDGE_CASE_BODIES
    }
    assert values(flatten_records(parsed_df)) == [
        (response_id, record_num, None, *record)
        for response_id, body in enumerate(EDGE_CASE_BODIES, start=2)
        for record_num, record in enumerate(plain.parse_records(body), start=1)
    ]


def test_extract_uses_latest_valid_response_per_request(spark, data_dir):
    expected = plain.build_extract(
        stored_rows(data_dir, "api_responses"), RESPONSES_RUN_SETTINGS.slice_dates
    )
    assert_same_rows(jobs.sliced_extract(spark, data_dir).collect(), expected)


def test_quarantine_contains_all_invalid_responses(spark, data_dir):
    responses = [
        row | {"problem": plain.get_response_problem(row["body"])}
        for row in stored_rows(data_dir, "api_responses")
    ]
    successful_request_ids = {
        row["request_id"] for row in responses if not row["problem"]
    }
    expected = [
        (
            row["response_id"],
            row["request_id"],
            row["slice_date"],
            row["problem"],
            row["request_id"] in successful_request_ids,
        )
        for row in responses
        if row["problem"]
    ]
    assert_same_rows(jobs.response_quarantine(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    ("responses", "missing_slices", "unanswered"),
    [
        (
            [
                (1, DAY, "<Fault/>"),
                (1, DAY, make_response_xml()),
                (2, NEXT_DAY, make_response_xml()),
            ],
            [],
            0,
        ),
        ([(1, DAY, make_response_xml())], [NEXT_DAY], 0),
        ([(1, DAY, "<Fault/>"), (2, NEXT_DAY, "<Fault/>")], [DAY, NEXT_DAY], 2),
        (
            [
                (1, DAY, make_response_xml()),
                (2, NEXT_DAY, make_response_xml()),
                (3, DAY, " cut <"),
            ],
            [],
            1,
        ),
    ],
)
def test_fetch_is_complete_only_if_all_slices_and_requests_succeed(
    spark, workspace, responses, missing_slices, unanswered
):
    rows = [
        dict(zip(("request_id", "slice_date", "body"), response))
        for response in responses
    ]
    fetch = assemble_fetch(
        make_df(spark, "api_responses", rows), [DAY, NEXT_DAY], workspace
    )
    assert (fetch.missing_slices, fetch.unanswered_requests) == (
        missing_slices,
        unanswered,
    )
    assert fetch.complete == (not missing_slices and not unanswered)
    assert values(fetch.unusable, "body") == [
        body for *_, body in responses if body != make_response_xml()
    ]

    extract_table, status_table = (Table(spark, workspace.path()) for _ in range(2))
    fetch.store(extract_table, status_table)
    missing_slices_csv = ",".join(map(str, missing_slices))
    assert values(status_table.read()) == [
        (extract_table.version, fetch.complete, missing_slices_csv, unanswered)
    ]


def test_live_fetch_requests_each_slice_once(workspace, tmp_path):
    page_template = make_response_xml("<ID>{}</ID>")

    def fake_service(slice_date):
        os.mkdir(tmp_path / str(slice_date))
        return [page_template.format(f"{slice_date} {page_num}") for page_num in (1, 2)]

    extract_df = fetch_window(
        workspace, fake_service, RESPONSES_RUN_SETTINGS
    ).as_extract()
    ordered_ids = [appt_id for _, appt_id in values(extract_df, "fetch_seq", "appt_id")]
    assert ordered_ids == [
        f"{slice_date} {page_num}"
        for slice_date in RESPONSES_RUN_SETTINGS.slice_dates
        for page_num in (1, 2)
    ]


@pytest.mark.parametrize("limit", [1, 3])
def test_live_fetch_limits_request_parallelism(workspace, limit):
    def fake_service(slice_date):
        return [str(TaskContext.get().partitionId())]

    pages_df = fetch_pages(
        workspace, fake_service, RESPONSES_RUN_SETTINGS.slice_dates, limit
    )
    assert len(set(values(pages_df, "body"))) == limit


def test_live_fetch_raises_if_any_slice_fails(workspace):
    two_slice_settings = replace(RESPONSES_RUN_SETTINGS, slice_days=60)

    def unreachable_service(slice_date):
        raise ConnectionError("no route to the service")

    with pytest.raises(Exception, match="no route to the service"):
        fetch_window(workspace, unreachable_service, two_slice_settings)
    with pytest.raises(IncompleteFetchError):
        fetch_window(
            workspace,
            lambda slice_date: ["<Response/>", "<Fault/>"],
            two_slice_settings,
        )


def test_read_table_omits_column_only_if_missing_from_all_files(spark, tmp_path):
    table_dir = tmp_path / "odd name" / "insurers.parquet"
    make_df(spark, "row_num bigint, case_name string", [(2, "Acme")]).write.parquet(
        str(table_dir)
    )
    with pytest.raises(KeyError, match="insurance_id"):
        build_insurer_lookup(read_table(spark, str(table_dir.parent), "insurers"))
    add_file(table_dir.parent, "insurers", [(3, "Bo", "7")])
    result_df = read_table(spark, str(table_dir.parent), "insurers")
    assert values(result_df) == [(2, "Acme", None), (3, "Bo", "7")]


def test_read_table_supports_partitioned_parquet(spark, tmp_path):
    extract_df = make_df(spark, "appt_extract", [{"slice_date": DAY, "appt_id": "1"}])
    extract_df.write.partitionBy("slice_date").parquet(
        str(tmp_path / "appt_extract.parquet")
    )
    result_df = read_table(spark, str(tmp_path), "appt_extract")
    assert values(result_df, "slice_date", "appt_id") == [(DAY, "1")]


def test_row_numbers_continue_across_files_in_filename_order(workspace, tmp_path):
    files = {
        "0 empty.csv": "",
        "a 1.csv": 'ID,Note\n007," two\nlines, ""quoted"" \\"\n,\n',
        "a+2.csv": "ID,Note\n",
        "a!3.csv": "ID,Note\n1.0, padded \n#2,x",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    sheet_df = read_sheet_with_row_numbers(
        workspace, str(tmp_path), rename={"ID": "appt_id"}
    )
    assert sheet_df.columns == ["row_num", "appt_id", "Note"]
    assert values(sheet_df) == [
        (2, "007", ' two\nlines, "quoted" \\'),
        (3, "", ""),
        (4, "1.0", " padded "),
        (5, "#2", "x"),
    ]


def test_row_numbering_does_not_shuffle_sheet_rows(
    workspace, configure, capsys, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for file_index in range(3):
        (tmp_path / f"{file_index}.csv").write_text(f"ID\n{file_index}\n")
    sheet_df = read_sheet_with_row_numbers(workspace, str(tmp_path))
    sheet_df.explain()
    plan_above_scan, data_scan = capsys.readouterr().out.split("FileScan")[:2]
    assert "[ID#" in data_scan and "Exchange" not in plan_above_scan
    assert values(sheet_df) == [(2, "0"), (3, "1"), (4, "2")]


@pytest.mark.parametrize("content", ["", "ID,Note\n"])
def test_empty_and_header_only_sheets_have_no_rows(spark, workspace, tmp_path, content):
    (tmp_path / "sheet.csv").write_text(content)
    assert read_sheet_with_row_numbers(workspace, str(tmp_path)).count() == 0
    assert read_sheet(spark, str(tmp_path)).count() == 0


def test_read_sheet_handles_bom_and_crlf(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(
        '\ufeffID,Note\r\n1,"a\nb"\r\n2,ñ\r\n'.encode()
    )
    sheet_df = read_sheet(spark, str(tmp_path))
    assert (sheet_df.columns, values(sheet_df)) == (
        ["ID", "Note"],
        [("1", "a\nb"), ("2", "ñ")],
    )


def test_read_sheet_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("ID,Note\n1,x\n")
    (tmp_path / "2.csv").write_text("Note,ID\nx,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_sheet(spark, str(tmp_path)).collect()
