"""Data quality checks on the mirror and warehouse tables, and an audit trail of sync changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from slotsync.functions.cells import read_number, read_time
from slotsync.functions.compare import build_diff_conditions, concat_matching_names
from slotsync.functions.sql import prevent_inlining, literal, struct_of
from slotsync.functions.text import has_content
from slotsync.operators.columns import (
    aggregate,
    create_literal_df,
    cast_columns,
    with_column_exprs,
    select_columns,
)
from slotsync.plans.quality import rule_violations
from slotsync.plans.reconcile import CELL_CHANGES
from slotsync.plans.records import get_current_records
from slotsync.schema import DELETED, KEY, VALUES

# Column types from the sheet's documentation. All other columns are declared as strings.
DECLARED_TYPES = {
    "created_date": "datetime",
    "last_modified_date": "datetime",
    "patient_id": "integer",
    "patient_case_id": "integer",
    "start_date": "datetime",
    "end_date": "datetime",
    "done": "integer",
    "start_only_date": "date",
    "month_date": "date",
    "month_num": "integer",
    "week_num": "integer",
    "time_hours": "float",
}


def find_mirror_violations(mirror: DataFrame) -> DataFrame:
    """Validate the mirror against the output quality rules. Numbers are not rounded first."""
    numeric_types = dict.fromkeys(["done", "month_num", "time_hours"], "double")
    return rule_violations(
        cast_columns(mirror, {**numeric_types, "start_date": "timestamp_ntz"}),
        "row_num",
    )


def profile_column_types(
    df: DataFrame, declared_types: Mapping[str, str] = DECLARED_TYPES
) -> DataFrame:
    """Profile each string column for blanks, type mismatches, cardinality and maximum length.

    Values are grouped first so that each distinct value is parsed only once.
    """
    unpivoted = df.unpivot([], None, "column_name", "cell")
    value_counts = aggregate(unpivoted, ["column_name", "cell"], copies="count(1)")
    placeholder_rows = [(name, None, 0) for name in df.columns]
    padded_counts = value_counts.union(
        create_literal_df(df.sparkSession, dict(value_counts.dtypes), placeholder_rows)
    )
    type_cases = " ".join(
        f"WHEN {literal(name)} THEN {literal(declared_types.get(name, 'string'))}"
        for name in df.columns
    )
    typed = with_column_exprs(
        padded_counts,
        declared_type=f"CASE column_name {type_cases} END",
        filled=has_content("cell"),
    )
    matches_type = f"""CASE
        WHEN declared_type IN ('datetime', 'date') THEN {read_time("cell")} IS NOT NULL
        WHEN declared_type = 'float' THEN {read_number("cell")} IS NOT NULL
        WHEN declared_type = 'integer' THEN {read_number("cell")} % 1 <=> 0
        ELSE true END"""
    return aggregate(
        with_column_exprs(typed, bad=f"filled AND NOT {matches_type}"),
        ["column_name", "declared_type"],
        blank_cells="sum(if(filled, 0, copies))",
        bad_cells="sum(if(bad, copies, 0))",
        distinct_values="count_if(filled)",
        max_length="coalesce(max(length(cell)), 0)",
    )


def detect_drift(mirror: DataFrame, target: DataFrame) -> DataFrame:
    """Find the appointments and columns that differ between the mirror and the warehouse."""
    mirror_records = select_columns(
        get_current_records(mirror), KEY, mirror=struct_of(VALUES)
    )
    joined = mirror_records.join(
        select_columns(target, KEY, target=struct_of(VALUES)), KEY, "full_outer"
    )
    diff_columns = concat_matching_names(
        build_diff_conditions("mirror.", "target.", VALUES, blank_is_null=True)
    )
    compared = select_columns(
        joined,
        KEY,
        drift=f"""CASE
            WHEN target IS NULL THEN 'only_mirror'
            WHEN mirror IS NULL THEN 'only_target'
            WHEN mirror.confirmation_status = '{DELETED}'
                AND NOT target.confirmation_status <=> '{DELETED}' THEN 'missed_deletion'
            ELSE 'different' END""",
        differing_columns=prevent_inlining(
            f"if(mirror IS NULL OR target IS NULL, NULL, {diff_columns})"
        ),
    )
    return compared.filter("NOT differing_columns <=> ''")


def get_cell_changes(reconciled: DataFrame) -> DataFrame:
    """Return one row per changed cell of an existing appointment, with old and new values as text."""

    def format_value(value: str, data_type: str) -> str:
        if data_type == "double":
            return f"if({value} IS NULL, NULL, format_string('%.6f', {value} + 0D))"
        return f"cast({value} AS string)"

    change_structs = ", ".join(
        f"""if({CELL_CHANGES[name]}, struct(
            '{name}' AS column_name,
            {format_value(f"old_{name}", data_type)} AS old_value,
            {format_value(name, data_type)} AS new_value), NULL)"""
        for name, data_type in VALUES.items()
    )
    modified = reconciled.filter("change_type IN ('changed', 'deleted')")
    changes = select_columns(
        modified, KEY, "change_type", cell=f"explode(array({change_structs}))"
    )
    return changes.filter("cell IS NOT NULL").selectExpr(
        KEY, "cell.column_name", "change_type", "cell.old_value", "cell.new_value"
    )
