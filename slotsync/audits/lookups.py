"""Consistency checks between appointments and the manually maintained lookup sheets."""

from pyspark.sql import DataFrame

from slotsync.functions.cells import patient_number, plain_id
from slotsync.functions.text import normalize_for_matching
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.dedup import get_latest_per_key
from slotsync.operators.filters import filter_nonempty_keys
from slotsync.operators.joins import attach
from slotsync.operators.similarity import edit_distance_join
from slotsync.plans.enrich import SELF_PAYER, with_payer
from slotsync.plans.lookups import Lookups, get_patient_entries
from slotsync.plans.records import build_cleaning_expressions


def find_unmapped_values(extract: DataFrame, lookups: Lookups) -> DataFrame:
    """Find statuses, reasons and payers missing from their lookup, with a row count for each.

    ``near_key`` is a lookup key that differs only in case or padding and probably needs fixing.
    """
    cleaning_exprs = build_cleaning_expressions(
        "confirmation_status",
        "appointment_reason",
        "patient_id",
        "patient_case_name",
        "payer_scenario",
    )
    lookup_inputs = select_columns(
        with_payer(select_columns(extract, **cleaning_exprs), lookups.patient),
        done="confirmation_status",
        service="appointment_reason",
        insurer="patient_case_name",
    )
    unpivoted = lookup_inputs.unpivot([], None, "lookup", "lookup_key").filter(
        "lookup_key IS NOT NULL"
    )
    value_counts = aggregate(unpivoted, ["lookup", "lookup_key"], row_count="count(1)")

    lookup_keys = lookups.as_table().filter("lookup <> 'patient'")
    normalized_key = normalize_for_matching("lookup_key")
    near_matches = aggregate(
        with_column_exprs(lookup_keys, loose=normalized_key),
        ["lookup", "loose"],
        near_key="min(lookup_key)",
    )
    unmapped = with_column_exprs(
        value_counts.join(lookup_keys, ["lookup", "lookup_key"], "left_anti"),
        loose=normalized_key,
    )
    return unmapped.join(near_matches, ["lookup", "loose"], "left").selectExpr(
        "lookup", "lookup_key AS unmapped_value", "row_count", "near_key"
    )


def suggest_payer_matches(
    records: DataFrame, insurers: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Suggest the closest insurer within ``max_edits`` for each unmatched payer, ignoring case."""
    known_names = filter_nonempty_keys(
        select_columns(insurers, "case_name"), "case_name"
    ).distinct()
    payer_counts = aggregate(
        filter_nonempty_keys(records, "patient_case_name"),
        ["patient_case_name"],
        appointments="count(1)",
    )
    unmatched = payer_counts.join(
        select_columns(known_names, patient_case_name="case_name"),
        "patient_case_name",
        "anti",
    )
    matches = edit_distance_join(
        select_columns(
            unmatched,
            "patient_case_name",
            "appointments",
            written=normalize_for_matching("patient_case_name"),
        ),
        with_column_exprs(known_names, meant=normalize_for_matching("case_name")),
        "written",
        "meant",
        max_edits,
    )
    candidates = select_columns(
        matches, *unmatched.columns, option="struct(distance, case_name)"
    )
    return aggregate(
        unmatched.unionByName(candidates, allowMissingColumns=True),
        unmatched.columns,
        suggested_name="min(option).case_name",
        distance="min(option).distance",
    )


def find_patient_sheet_errors(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Find patients with missing or duplicate sheet rows, or a payer other than their insurer."""
    patient_lookup = get_latest_per_key(
        filter_nonempty_keys(get_patient_entries(patients), "lookup_key"),
        ["lookup_key"],
        ["row_num"],
        sheet_rows="count(1)",
    ).selectExpr(
        "lookup_key AS patient_number", "sheet_rows", "lookup_value AS current_insurer"
    )
    is_insured = f"patient_case_name NOT IN ('', '{SELF_PAYER}')"
    billing_counts = with_column_exprs(
        aggregate(records, ["patient_id", "patient_case_name"], bills="count(1)"),
        patient_number=patient_number(plain_id("patient_id")),
        payer=f"if({is_insured}, {normalize_for_matching('patient_case_name')}, NULL)",
    )
    joined = attach(
        filter_nonempty_keys(billing_counts, "patient_number"),
        patient_lookup,
        ["patient_number"],
    )
    patient_stats = aggregate(
        with_column_exprs(joined, sheet_rows="coalesce(sheet_rows, 0)"),
        ["patient_number", "sheet_rows", "current_insurer"],
        appointments="sum(bills)",
        other_payer_rows=f"sum(if(payer <> {normalize_for_matching('current_insurer')}, bills, 0))",
    )
    violations = patient_stats.filter("sheet_rows <> 1 OR other_payer_rows > 0")
    count_columns = ("appointments", "sheet_rows")
    return select_columns(
        violations,
        "patient_number",
        *count_columns,
        "current_insurer",
        "other_payer_rows",
    )
