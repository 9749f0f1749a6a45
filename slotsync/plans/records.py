"""Parse extract and mirror rows into typed records."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from slotsync.functions.cells import plain_id, read_time
from slotsync.functions.compare import fingerprint
from slotsync.functions.text import (
    blank_to_null,
    is_clean_text,
    status_text,
    title_case,
    trimmed,
    remove_stray_accents,
)
from slotsync.operators.columns import (
    Conversion,
    aggregate,
    break_codegen_stage,
    align_to_schema,
    cast_columns,
    with_column_exprs,
    select_columns,
)
from slotsync.operators.dedup import get_latest_per_key
from slotsync.operators.filters import filter_nonempty_keys
from slotsync.operators.joins import attach
from slotsync.schema import (
    ID_COLUMNS,
    KEY,
    MERGE_COMPARE_COLUMNS,
    MIRROR_SCHEMA,
    RECORD_SCHEMA,
    TIME_COLUMNS,
    VALUES,
)

RECORD_CONVERSIONS = {
    name: "id" if name in ID_COLUMNS else dtype for name, dtype in RECORD_SCHEMA.items()
}


def _normalize_name(text: str) -> str:
    return title_case(trimmed(text))


# Normalizer for each free-text source field. Locations keep their case, and patient names are
# not trimmed.
TEXT_NORMALIZERS: dict[str, Callable[[str], str]] = {
    "confirmation_status": status_text,
    "location_name": trimmed,
    "patient_full_name": title_case,
    "patient_case_name": _normalize_name,
    "payer_scenario": _normalize_name,
    "appointment_reason": _normalize_name,
    "provider": _normalize_name,
}


def build_cleaning_expressions(
    *fields: str, time_formats: Sequence[str] = ()
) -> dict[str, str]:
    """Build a SQL expression to clean and parse each given source field. Blanks become null."""

    def build_expression(field: str) -> str:
        text = remove_stray_accents(field)
        if field in ID_COLUMNS:
            return plain_id(text)
        if field in TIME_COLUMNS:
            return read_time(text, time_formats)
        # Fast path: most values are already clean, and checking is much cheaper than normalizing.
        return blank_to_null(
            f"if({is_clean_text(field)}, {field}, {TEXT_NORMALIZERS[field](text)})"
        )

    return {field: build_expression(field) for field in fields}


def cast_record_columns(
    df: DataFrame,
    conversions: Mapping[str, Conversion] = RECORD_CONVERSIONS,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Cast record columns from strings to their target types, leaving other columns unchanged."""
    time_conversions = {name: conversions[name] for name in TIME_COLUMNS}
    other_conversions = {
        name: conversions[name] for name in conversions if name not in time_conversions
    }
    return cast_columns(
        break_codegen_stage(cast_columns(df, time_conversions, time_formats)),
        other_conversions,
        time_formats,
    )


def parse_mirror(
    mirror_df: DataFrame,
    overrides: Mapping[str, Conversion] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse each mirror row into ``row_num`` and a typed record, without cleaning or recomputing.

    Columns are matched by name: missing columns are null and extra columns are dropped.
    ``overrides`` replaces the default conversion for the specified columns.
    """
    conversions = {**RECORD_CONVERSIONS, **(overrides or {})}
    return cast_record_columns(
        align_to_schema(mirror_df, MIRROR_SCHEMA), conversions, time_formats
    )


def get_current_records(mirror_df: DataFrame) -> DataFrame:
    """Return each appointment's latest mirror row as ``row_num`` and a typed record.

    The ID is unchanged after grouping, so a downstream join on it avoids a second shuffle.
    """
    projected_df = select_columns(
        mirror_df, *(name for name in MIRROR_SCHEMA if name in mirror_df.columns)
    )
    valid_df = filter_nonempty_keys(
        with_column_exprs(projected_df, appt_id=plain_id(KEY)), KEY
    )
    return parse_mirror(
        get_latest_per_key(valid_df, [KEY], ["row_num"]), {KEY: lambda key: key}
    )


def compute_fingerprints(records_df: DataFrame, position_col: str) -> DataFrame:
    """Compute each record's hashes and the first position at which each hash occurs.

    ``row_hash`` covers every column except the ID. ``guard_hash`` covers the columns compared by
    the warehouse merge.
    """
    hashes_df = select_columns(
        records_df,
        position_col,
        KEY,
        row_hash=fingerprint(VALUES),
        guard_hash=fingerprint(MERGE_COMPARE_COLUMNS),
    )
    first_position_expr = f"min({position_col})"
    first_by_row_hash_df = aggregate(
        hashes_df, ["row_hash", "guard_hash"], first_same_row=first_position_expr
    )
    first_by_guard_hash_df = aggregate(
        first_by_row_hash_df, ["guard_hash"], first_same_guard="min(first_same_row)"
    )
    first_positions_df = attach(
        first_by_row_hash_df, first_by_guard_hash_df, ["guard_hash"]
    ).drop("guard_hash")
    return attach(hashes_df, first_positions_df, ["row_hash"])
