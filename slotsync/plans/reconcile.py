"""Reconcile a standardized extract with the mirror and detect changes."""

from pyspark.sql import DataFrame, SparkSession

from slotsync.functions.cells import plain_id, read_time
from slotsync.functions.compare import build_diff_conditions
from slotsync.functions.sql import prevent_inlining
from slotsync.operators.bloom import BloomFilter
from slotsync.operators.columns import (
    aggregate,
    break_codegen_stage,
    align_to_schema,
    with_column_exprs,
    select_columns,
)
from slotsync.operators.filters import filter_nonempty_keys, filter_by_period
from slotsync.operators.snapshots import (
    get_distinct_keys,
    get_impacted_keys,
    get_missing_keys,
    join_latest_versions,
    filter_by_keys,
)
from slotsync.plans.enrich import (
    with_completion,
    with_deletions,
    with_payer,
    with_payer_code,
)
from slotsync.plans.lookups import Lookups
from slotsync.plans.records import build_cleaning_expressions, cast_record_columns
from slotsync.plans.standardize import standardize
from slotsync.schema import DELETED, KEY, MIRROR_SCHEMA, RECORD_SCHEMA, VALUES
from slotsync.settings import Period, SyncSettings
from slotsync.sources.tables import read_table

CELL_CHANGES = build_diff_conditions("old_", "", VALUES)
"""SQL condition per value column that is true when the reconciled and mirror values differ."""


def reconcile(
    standardized_df: DataFrame,
    mirror_df: DataFrame,
    lookups: Lookups,
    settings: SyncSettings,
) -> DataFrame:
    """Return one record per appointment that was fetched or is now missing from the sync window.

    Incoming values take precedence and nulls fall back to the mirror, so the source cannot clear
    a field. Missing appointments become tombstones. Completion and payer are recomputed from the
    merged values; service and the calendar columns are not.

    Each row also includes its ``fetch_seq``, the mirror's values as ``old_<column>``, and a
    ``change_type`` of ``new``, ``changed``, ``deleted`` or null. The old values come from the same
    single join on the ID and are parsed only for impacted appointments.
    """
    joined_df = join_latest_versions(
        align_to_schema(standardized_df, {"fetch_seq": "bigint", **RECORD_SCHEMA}),
        with_column_exprs(
            align_to_schema(mirror_df, MIRROR_SCHEMA),
            appt_id=prevent_inlining(plain_id(KEY)),
        ),
        key=KEY,
        fresh_order="fetch_seq",
        published_order="row_num",
        expected=settings.window.holds(read_time("start_date", settings.time_formats)),
    )
    flattened_df = joined_df.selectExpr(
        f"{KEY} AS id", "fresh", "vanished", "old IS NULL AS is_new", "old.*"
    )
    old_value_exprs = {f"old_{name}": name for name in VALUES}
    merged_df = select_columns(
        break_codegen_stage(
            cast_record_columns(flattened_df, time_formats=settings.time_formats)
        ),
        "vanished",
        "is_new",
        appt_id="id",
        fetch_seq="fresh.fetch_seq",
        **{name: f"coalesce(fresh.{name}, {name})" for name in VALUES},
        **old_value_exprs,
    )
    enriched_df = (
        merged_df.transform(with_completion, lookups.done)
        .transform(with_deletions, "vanished")
        .transform(with_payer, lookups.patient)
        .transform(with_payer_code, lookups.insurer)
    )
    change_type_expr = f"""CASE
        WHEN is_new THEN 'new'
        WHEN {" OR ".join(CELL_CHANGES.values())} THEN if(vanished, 'deleted', 'changed') END"""
    return select_columns(
        enriched_df,
        *RECORD_SCHEMA,
        "fetch_seq",
        *old_value_exprs,
        change_type=prevent_inlining(change_type_expr),
    )


def prefilter_mirror(
    mirror_df: DataFrame,
    extract_df: DataFrame,
    extract_row_count: int,
    settings: SyncSettings,
) -> DataFrame:
    """Filter the mirror to the rows needed for reconciliation, allowing false positives.

    Keeps every row for IDs that were fetched or start inside the sync window. A Bloom filter on
    these IDs, built from two narrow columns, prunes the remaining history before the shuffle.
    """
    aligned_df = align_to_schema(mirror_df, {**MIRROR_SCHEMA, **dict(mirror_df.dtypes)})
    in_window_df = filter_by_period(
        aligned_df, "start_date", settings.window, settings.time_formats
    )
    impacted_ids_df = select_columns(
        extract_df, id=build_cleaning_expressions(KEY)[KEY]
    ).union(select_columns(in_window_df, id=plain_id(KEY)))
    return BloomFilter.of(impacted_ids_df, "id", extract_row_count).screen(
        aligned_df, plain_id(KEY)
    )


def reconcile_folder(
    spark: SparkSession, data_dir: str, settings: SyncSettings
) -> DataFrame:
    """Standardize the extract in ``data_dir`` and reconcile it with that directory's mirror."""
    extract_df = read_table(spark, data_dir, "appt_extract")
    lookups = Lookups.read(spark, data_dir)
    mirror_df = read_table(spark, data_dir, "appt_mirror")
    prefiltered_df = prefilter_mirror(
        mirror_df, extract_df, extract_df.count(), settings
    )
    return reconcile(
        standardize(extract_df, lookups, settings), prefiltered_df, lookups, settings
    )


def get_delta(reconciled_df: DataFrame) -> DataFrame:
    """Return the reconciled records to publish, with ``change_type`` and ``fetch_seq``."""
    return select_columns(
        reconciled_df.filter("change_type IS NOT NULL"),
        "change_type",
        "fetch_seq",
        *RECORD_SCHEMA,
    )


def get_impacted_rows(
    extract_df: DataFrame, mirror_df: DataFrame, window: Period
) -> DataFrame:
    """Return raw mirror rows, including duplicates, for IDs fetched or missing from the window."""
    fetched_ids_df = select_columns(extract_df, id=build_cleaning_expressions(KEY)[KEY])
    keyed_mirror_df = with_column_exprs(mirror_df, id=plain_id(KEY))
    missing_ids_df = get_missing_keys(
        filter_by_period(keyed_mirror_df, "start_date", window), fetched_ids_df, "id"
    )
    return filter_by_keys(
        keyed_mirror_df, get_impacted_keys(fetched_ids_df, missing_ids_df, "id"), "id"
    ).drop("id")


def get_fetched_ids(extract_df: DataFrame) -> DataFrame:
    """Return the distinct normalized IDs in the raw extract."""
    return get_distinct_keys(select_columns(extract_df, appt_id=plain_id(KEY)), KEY)


def vanished(extract_df: DataFrame, mirror_df: DataFrame, window: Period) -> DataFrame:
    """Return mirror appointments in the sync window that are missing from the extract."""
    parsed_df = select_columns(
        mirror_df,
        "row_num",
        appt_id=plain_id(KEY),
        start=read_time("start_date"),
        deleted=f"confirmation_status <=> '{DELETED}'",
    )
    in_window = window.holds("start")
    published_df = aggregate(
        filter_nonempty_keys(parsed_df, KEY),
        [KEY],
        rows_in_window=f"count_if({in_window})",
        first_start=f"min(if({in_window}, start, NULL))",
        already_deleted="max_by(deleted, row_num)",
    )
    return published_df.filter("rows_in_window > 0").join(
        get_fetched_ids(extract_df), KEY, "left_anti"
    )
