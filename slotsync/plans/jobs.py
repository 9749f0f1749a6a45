"""Job entry points for the full sync and its individual steps.

Jobs that publish write to their own copies of the destinations in a new workspace. Tables in the
data directory are never modified.
"""

import logging
from calendar import MONDAY
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from slotsync.operators.columns import (
    create_literal_df,
    with_column_exprs,
    select_columns,
)
from slotsync.operators.dedup import get_latest_per_key
from slotsync.plans import enrich
from slotsync.plans.lookups import Lookups
from slotsync.plans.reconcile import (
    get_delta,
    get_impacted_rows,
    reconcile_folder,
    vanished,
)
from slotsync.plans.records import (
    TEXT_NORMALIZERS,
    build_cleaning_expressions,
    compute_fingerprints,
    parse_mirror,
)
from slotsync.plans.reenrich import reenrich_mirror
from slotsync.plans.standardize import standardize_and_validate
from slotsync.plans.sync import (
    Destinations,
    count_stages,
    get_changes_outside_lookback,
    run_sync,
    run_sync_from_responses,
)
from slotsync.schema import KEY, RECORD_SCHEMA, TIME_COLUMNS, VERSION_ORDER
from slotsync.settings import EXTRACT_RUN_SETTINGS, RESPONSES_RUN_SETTINGS, SyncSettings
from slotsync.sinks.copies import copy_mirror
from slotsync.sinks.mirror import Mirror
from slotsync.sinks.table import Table
from slotsync.sinks.warehouse import Warehouse
from slotsync.sources.responses import IncompleteFetchError
from slotsync.sources.tables import read_table
from slotsync.workspace import Workspace

log = logging.getLogger(__name__)

DAY_FIRST_SETTINGS = replace(
    EXTRACT_RUN_SETTINGS, time_formats=("d/M/yyyy H:mm",), week_start_day=MONDAY
)

_PUBLISHED_CHANGE_SCHEMA = {
    "change_type": "string",
    "target_action": "string",
    **RECORD_SCHEMA,
}


def load_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four lookups with one value per key from the catalog, patient and insurer sheets."""
    for sheet in ("master_catalog", "patients", "insurers"):
        log.info(
            "The sheet %s has %d rows",
            sheet,
            read_table(spark, data_dir, sheet).count(),
        )
    return Lookups.read(spark, data_dir).as_table()


def mirror_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mirror's string columns into typed records. Invalid values become null."""
    return parse_mirror(read_table(spark, data_dir, "appt_mirror"))


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize names, statuses and other free-text fields to a consistent form."""
    return select_columns(
        read_table(spark, data_dir, "appt_extract"),
        "fetch_seq",
        **build_cleaning_expressions(*TEXT_NORMALIZERS),
    )


def parse_ids_and_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize IDs and parse mixed-format timestamps without failing on invalid values."""
    cleaning_exprs = build_cleaning_expressions(
        KEY, "patient_id", "patient_case_id", *TIME_COLUMNS
    )
    return select_columns(
        read_table(spark, data_dir, "appt_extract"), "fetch_seq", **cleaning_exprs
    )


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each appointment's Friday-to-Thursday week, ISO week and month columns."""
    extract_df = read_table(spark, data_dir, "appt_extract")
    timestamps_df = select_columns(
        extract_df,
        "fetch_seq",
        **build_cleaning_expressions("created_date", "start_date"),
    )
    return select_columns(
        enrich.with_calendar(timestamps_df), "fetch_seq", *enrich.CALENDAR_COLUMNS
    )


def payer_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the payer and payer code for each fetched appointment."""
    lookups = Lookups.read(spark, data_dir)
    cleaning_exprs = build_cleaning_expressions(
        "patient_id", "patient_case_name", "payer_scenario"
    )
    cleaned_df = select_columns(
        read_table(spark, data_dir, "appt_extract"), "fetch_seq", **cleaning_exprs
    )
    enriched_df = enrich.with_payer_code(
        enrich.with_payer(cleaned_df, lookups.patient), lookups.insurer
    )
    return select_columns(enriched_df, "fetch_seq", "patient_case_name", "case_name_id")


def standardize_extract(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Clean, deduplicate and enrich the extract, and log data quality issues."""
    extract_df = read_table(spark, data_dir, "appt_extract")
    lookups = Lookups.read(spark, data_dir)
    workspace = Workspace(spark, "standardize")
    standardized_df, _ = standardize_and_validate(
        extract_df, lookups, settings, workspace
    )
    return standardized_df


def vanished_appointments(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Return mirror appointments in the sync window that are missing from the source."""
    extract_df = read_table(spark, data_dir, "appt_extract")
    return vanished(
        extract_df, read_table(spark, data_dir, "appt_mirror"), settings.window
    )


def reconcile_snapshot(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Reconcile the extract with the mirror, emitting tombstones for source deletions."""
    return select_columns(reconcile_folder(spark, data_dir, settings), *RECORD_SCHEMA)


def change_delta(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Find the appointments that are new, changed or deleted since the mirror was published."""
    return get_delta(reconcile_folder(spark, data_dir, settings)).drop("fetch_seq")


def held_back_changes(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Return changes that would be written to the mirror but not the warehouse, with the reason."""
    return get_changes_outside_lookback(
        get_delta(reconcile_folder(spark, data_dir, settings)), settings
    )


def impacted_mirror_rows(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Return all raw mirror rows that a sync may overwrite, for a pre-sync backup."""
    extract_df = read_table(spark, data_dir, "appt_extract")
    return get_impacted_rows(
        extract_df, read_table(spark, data_dir, "appt_mirror"), settings.window
    )


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged version of each appointment, with its version count."""
    staged_df = read_table(spark, data_dir, "appt_staging")
    return get_latest_per_key(
        staged_df, [KEY], [*VERSION_ORDER, "load_seq"], versions="count(1)"
    )


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each staged record so that wide rows can be compared by a single value."""
    return compute_fingerprints(read_table(spark, data_dir, "appt_staging"), "load_seq")


def mirror_reenrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute derived columns for the entire mirror and return the corrected rows."""
    workspace = Workspace(spark, "reenrich")
    mirror = copy_mirror(workspace, data_dir)
    return reenrich_mirror(mirror, Lookups.read(spark, data_dir), workspace)


def sync_run_report(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Count the rows at each stage of a sync without publishing anything."""
    table_names = (
        "appt_extract",
        "appt_mirror",
        "master_catalog",
        "patients",
        "insurers",
    )
    return count_stages(
        *(read_table(spark, data_dir, name) for name in table_names), settings
    )


def sync_run(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Run one sync and return all rows of the resulting warehouse table and mirror."""
    workspace = Workspace(spark, "sync")
    destinations = Destinations.copy_of(workspace, data_dir)
    extract_df = read_table(spark, data_dir, "appt_extract")
    run_sync(
        extract_df, Lookups.read(spark, data_dir), destinations, settings, workspace
    )
    return destinations.read(settings.time_formats)


def sync_first_load(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Run the initial load of the extract into an empty mirror and warehouse table."""
    workspace = Workspace(spark, "first-load")
    mirror = Mirror(spark, workspace.path("mirror"))
    warehouse = Warehouse(spark, workspace.path("warehouse")).create()
    extract_df = read_table(spark, data_dir, "appt_extract")
    lookups = Lookups.read(spark, data_dir)
    run_sync(extract_df, lookups, Destinations(mirror, warehouse), settings, workspace)
    target_keys_df = select_columns(warehouse.target.read(), KEY, found="true")
    joined_df = parse_mirror(mirror.read()).join(target_keys_df, KEY, "left")
    return select_columns(joined_df, *RECORD_SCHEMA, in_target="found IS NOT NULL")


def sync_from_responses(
    spark: SparkSession, data_dir: str, settings: SyncSettings = RESPONSES_RUN_SETTINGS
) -> DataFrame:
    """Sync from raw API responses and return the changes, or no rows if the fetch is incomplete."""
    workspace = Workspace(spark, "sync")
    destinations = Destinations.copy_of(workspace, data_dir)
    target = destinations.warehouse.target
    start_version = target.version
    try:
        result = run_sync_from_responses(
            read_table(spark, data_dir, "api_responses"),
            Lookups.read(spark, data_dir),
            destinations,
            Table(spark, workspace.path("quarantine")),
            settings,
            workspace,
        )
    except IncompleteFetchError as exc:
        log.error("The run failed and published nothing: %s", exc)
        return create_literal_df(spark, _PUBLISHED_CHANGE_SCHEMA)
    return _with_target_action(result.delta, target.read(since=start_version), settings)


def sync_local_conventions(
    spark: SparkSession, data_dir: str, settings: SyncSettings = DAY_FIRST_SETTINGS
) -> DataFrame:
    """Sync for clinics with day-first dates and Monday-start weeks, and return the changes."""
    workspace = Workspace(spark, "sync")
    destinations = Destinations.copy_of(workspace, data_dir)
    target = destinations.warehouse.target
    start_version = target.version
    extract_df = read_table(spark, data_dir, "appt_extract")
    result = run_sync(
        extract_df, Lookups.read(spark, data_dir), destinations, settings, workspace
    )
    return _with_target_action(result.delta, target.read(since=start_version), settings)


def _with_target_action(
    delta_df: DataFrame, target_df: DataFrame, settings: SyncSettings
) -> DataFrame:
    merged_df = select_columns(target_df, KEY, "action").filter("action <> 'kept'")
    action_expr = f"if({settings.is_recent()}, coalesce(action, 'kept'), 'not_staged')"
    return select_columns(
        with_column_exprs(
            delta_df.join(merged_df, KEY, "left"), target_action=action_expr
        ),
        *_PUBLISHED_CHANGE_SCHEMA,
    )


def sync_restart_after_stop(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Simulate recovery: stop a sync between destinations, rerun it twice and count the writes."""
    workspace = Workspace(spark, "restart")
    destinations = Destinations.copy_of(workspace, data_dir)
    extract_df = read_table(spark, data_dir, "appt_extract")
    lookups = Lookups.read(spark, data_dir)

    def run_attempt(attempt_number: int) -> dict[str, int]:
        mirror = Mirror(spark, destinations.mirror.table.path)
        warehouse = Warehouse(spark, destinations.warehouse.root)
        result = run_sync(
            extract_df,
            lookups,
            Destinations(mirror, warehouse),
            settings,
            workspace,
            stop_requested=lambda: attempt_number == 1,
        )
        mirror_rows_written = result.changes.total() if result.mirror else 0
        return {
            "attempt": attempt_number,
            "delta_rows": result.changes.total(),
            "staged_rows": result.warehouse["staged"],
            "target_inserted": result.warehouse["inserted"],
            "target_updated": result.warehouse["updated"],
            "mirror_replaced": mirror_rows_written - result.mirror["appended"],
            "mirror_appended": result.mirror["appended"],
            "target_rows": warehouse.target.read().count(),
            "mirror_rows": mirror.table.read().count(),
        }

    attempt_metrics = [run_attempt(attempt_number) for attempt_number in (1, 2, 3)]
    schema = dict.fromkeys(attempt_metrics[0], "bigint") | {"attempt": "int"}
    return create_literal_df(
        spark, schema, [list(metrics.values()) for metrics in attempt_metrics]
    )
