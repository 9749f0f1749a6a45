"""Tests for column-level SQL expressions. All malformed strings are synthetic."""

import re
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotsync.functions import calendar, cells, compare, text
from slotsync.functions.sql import literal
from slotsync.operators.columns import select_columns
from slotsync.plans.records import build_cleaning_expressions
from tests.rows import at, evaluate, make_df

EDGE_CASE_CHARS = (
    "abzABZ  '-.,/0\t\n\x1c\x85\u00a0\u2003\u200b´ñÑßÿİǆŉﬁª\u0301жЖゾ\uffff𐐀😀$\\"
)
text_lists = st.lists(st.text(EDGE_CASE_CHARS, max_size=10), min_size=100, max_size=200)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


@few_examples
@given(texts=text_lists)
def test_text_functions_match_python(spark, texts):
    funcs = (text.trimmed, text.title_case, text.status_text, text.has_content)
    actual = evaluate(
        spark, f"struct({', '.join(func('cell') for func in funcs)})", texts
    )
    assert [tuple(row) for row in actual] == [
        (
            raw.strip(),
            raw.title(),
            re.sub(r"\s*-\s*", "-", raw.strip()).title(),
            bool(raw.strip()),
        )
        for raw in texts
    ]


@few_examples
@given(
    texts=st.lists(
        st.text("abñß '-.,", max_size=7).map(str.title), min_size=100, max_size=200
    )
)
def test_clean_text_is_unchanged_by_normalization(spark, texts):
    is_unchanged = (
        f"cell = {text.status_text('cell')} AND cell = {text.title_case('cell')}"
    )
    assert all(
        evaluate(spark, f"NOT {text.is_clean_text('cell')} OR {is_unchanged}", texts)
    )


def test_long_strings_are_cleaned_without_truncation(spark):
    notes = ["Ab " * 30_000 + "Z", " " + "o'ab-" * 30_000 + "z "]
    df = make_df(spark, "provider string", [(note,) for note in notes])
    actual = [
        row.provider
        for row in select_columns(
            df, **build_cleaning_expressions("provider")
        ).collect()
    ]
    assert actual == [note.strip().title() for note in notes]


def test_cleaning_rules_are_column_specific(spark):
    fields = ("confirmation_status", "location_name", "patient_full_name", "provider")
    df = make_df(
        spark, dict.fromkeys(fields, "string"), [[" a´b - CD "] * 4, ["´"] * 4]
    )
    assert select_columns(df, **build_cleaning_expressions(*fields)).collect() == [
        ("Ab-Cd", "ab - CD", " Ab - Cd ", "Ab - Cd"),
        (None, None, None, None),
    ]


def test_normalizes_string_ids(spark):
    cases = {
        "21369.0": "21369",
        "\u00a0-7.000\n": "-7",
        "007": "007",
        "1.50": "1.50",
        "1.0.0": "1.0.0",
        "R-1.0": "R-1.0",
        " 1 2 ": "1 2",
        "٣.0": "٣.0",
        "9" * 60 + ".0": "9" * 60,
        " ": None,
        "": None,
        None: None,
    }
    assert_evaluates_to(spark, cells.plain_id("cell"), cases)


def test_formats_numeric_ids(spark):
    cases = {15011.0: "15011", 1e7: "10000000", 1.5: "1.5", None: None}
    assert_evaluates_to(spark, cells.format_numeric_id("cell"), cases, "double")


def test_normalizes_patient_numbers(spark):
    cases = {"010": "10", "000": "0", "100": "100", "-5": None, "1.5": None, "x1": None}
    assert_evaluates_to(spark, cells.patient_number("cell"), cases)


def test_parses_supported_timestamp_formats(spark):
    cases = {
        "2026-03-05": at("2026-03-05"),
        "3/5/2026": at("2026-03-05"),
        " 2026-03-05T09:30\u00a0": at("2026-03-05 09:30"),
        "2026-03-05 09:30:15.999999999": at("2026-03-05 09:30:15"),
        "2026-03-05T23:30:15-06:00": at("2026-03-05 23:30:15"),
        "2026-03-05T12:30Z": at("2026-03-05 12:30"),
        "03/05/2026 9:30": at("2026-03-05 09:30"),
        "3/5/2026 12:00:01 AM": at("2026-03-05 00:00:01"),
        "3/5/2026 12:00:01 PM": at("2026-03-05 12:00:01"),
        "12/12/2026 1:12:12 PM": at("2026-12-12 13:12:12"),
        "3/10/2024 2:30:00": at("2024-03-10 02:30"),
        "2/29/2024": at("2024-02-29"),
        "1/1/0001 12:00:00 AM": at("0001-01-01"),
    }
    assert_evaluates_to(spark, cells.read_time("cell"), cases)


def test_invalid_timestamps_parse_to_null(spark):
    invalid_inputs = [
        *(
            None,
            "",
            "TBD",
            "2026",
            "2026-03",
            "2026-3-5",
            "13/5/2026",
            "2/29/2026",
            "3/5/26",
        ),
        *(
            "2026-03-05 24:00",
            "2026-03-05 09:60",
            "2026-03-05 9:30",
            "2026-03-05 09:30.5",
        ),
        *(
            "3/5/2026 0:30:00 AM",
            "3/5/2026 13:00:00 PM",
            "3/5/2026 9:30 AM",
            "0000-01-01",
        ),
        *("2026-03-05 09:30:00 PM", "2026-03-05\nx", "x\n2026-03-05", "now"),
    ]
    assert_evaluates_to(spark, cells.read_time("cell"), dict.fromkeys(invalid_inputs))


def test_parses_custom_timestamp_formats(spark):
    cases = {"5 Mar 2026": at("2026-03-05"), "3/5/2026": at("2026-03-05"), "soon": None}
    assert_evaluates_to(spark, cells.read_time("cell", ["d MMM yyyy"]), cases)


def test_parses_numbers(spark):
    cases = {" 1.5\t": 1.5, "-2": -2.0, "+1E2": 100.0}
    invalid_cases = dict.fromkeys([None, "", "NaN", "10d", "1,5", ".5", "1.", "0x10"])
    assert_evaluates_to(spark, cells.read_number("cell"), cases | invalid_cases)


def test_integers_are_truncated_toward_zero(spark):
    cases = {
        "11.0": 11,
        "-1.9": -1,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "1e999": None,
    }
    assert_evaluates_to(spark, cells.read_integer("cell"), cases)


def test_formats_timestamps_without_fractional_seconds_or_timezone_shift(spark):
    cases = {at("2024-03-10 02:30:05.999"): "03/10/2024 02:30:05", None: ""}
    assert_evaluates_to(
        spark, cells.format_cell("cell", "timestamp_ntz"), cases, "timestamp_ntz"
    )


def test_week_labels(spark):
    cases = {
        date(2026, 3, 13): "03/13-03/19/26",
        date(2026, 3, 16): "03/13-03/19/26",
        date(2026, 3, 19): "03/13-03/19/26",
        date(2026, 3, 30): "03/27-04/02/26",
        date(2025, 12, 29): "12/26-01/01/26",
        None: None,
    }
    assert_evaluates_to(spark, calendar.week_label("cell"), cases, "date")


@pytest.mark.parametrize("first_day", [0, 4, 6])
def test_week_start_rounds_down_to_configured_weekday(spark, first_day):
    days = [date(1969, 11, 1) + timedelta(days=offset) for offset in range(900)]
    starts = evaluate(spark, calendar.week_start("cell", first_day), days, "date")
    assert {start.weekday() for start in starts} == {first_day}
    assert {(day - start).days for day, start in zip(days, starts)} == set(range(7))


def test_completed_hours(spark):
    early = at("2024-03-10 01:30")
    late = at("2024-03-10 03:00")
    rows = [
        (early, late, 1),
        (early, late, 2),
        (early, late, None),
        (late, early, 1),
        (early, None, 0),
    ]
    df = make_df(spark, "start timestamp_ntz, stop timestamp_ntz, done int", rows)
    hours_df = df.selectExpr(calendar.completed_hours("start", "stop", "done"))
    assert [row[0] for row in hours_df.collect()] == [1.5, 3.0, 0.0, 0.0, None]


def test_hours_differ_only_beyond_the_tolerance(spark):
    cases = {0.5: False, 0.5000009: False, 0.500002: True, None: True}
    assert_evaluates_to(
        spark, compare.differs("cell", "0.5D", "double"), cases, "double"
    )


def test_fingerprints_distinguish_rows_but_treat_null_as_empty_string(spark):
    schema = {"a": "string", "b": "string", "m": "int", "n": "int"}
    unique_rows = [
        ("1", "12"),
        ("11", "2"),
        ("x", None),
        (None, "x"),
        ("X", None),
        ("x ", None),
    ]
    unique_rows += [
        ("", "", 1, None),
        ("", "", None, 1),
        ("", "", 0, None),
        ("", "", None, None),
    ]
    df = make_df(spark, schema, [*unique_rows, ("x", "")])
    hashes = [row[0] for row in df.selectExpr(compare.fingerprint(schema)).collect()]
    assert len(set(hashes)) == len(unique_rows) and hashes[-1] == hashes[2]
    assert all(re.fullmatch("[0-9a-f]{32}", value) for value in hashes)


def test_literal_escapes_special_characters(spark):
    special_text = 'it\'s a \\ "test"\n${spark.app.name} %_ {x}'
    assert evaluate(spark, literal(special_text), [None]) == [special_text]
