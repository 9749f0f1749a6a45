"""Built-in audit jobs for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from slotsync.audits.extract import (
    find_conflicting_versions,
    compute_deletion_rates,
    count_time_warnings,
)
from slotsync.audits.lookups import (
    find_patient_sheet_errors,
    suggest_payer_matches,
    find_unmapped_values,
)
from slotsync.audits.published import (
    get_cell_changes,
    detect_drift,
    find_mirror_violations,
    profile_column_types,
)
from slotsync.plans.lookups import Lookups
from slotsync.plans.reconcile import reconcile_folder
from slotsync.settings import EXTRACT_RUN_SETTINGS, SyncSettings
from slotsync.sources.tables import read_table


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mirror rows that violate each of the five output quality rules."""
    return find_mirror_violations(read_table(spark, data_dir, "appt_mirror"))


def declared_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each mirror column against its declared type to show what a typed load would lose."""
    return profile_column_types(
        read_table(spark, data_dir, "appt_mirror").drop("row_num")
    )


def extract_time_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or unparseable timestamps and negative durations per extract slice."""
    return count_time_warnings(read_table(spark, data_dir, "appt_extract"))


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statuses, reasons and payers missing from the lookup tables."""
    return find_unmapped_values(
        read_table(spark, data_dir, "appt_extract"), Lookups.read(spark, data_dir)
    )


def payer_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known insurer for each unmatched, probably misspelled payer name."""
    target = read_table(spark, data_dir, "appt_target")
    return suggest_payer_matches(target, read_table(spark, data_dir, "insurers"))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appointments with conflicting versions in the extract."""
    return find_conflicting_versions(read_table(spark, data_dir, "appt_extract"))


def patient_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with missing or duplicate lookup entries, or a payer mismatch."""
    target = read_table(spark, data_dir, "appt_target")
    return find_patient_sheet_errors(target, read_table(spark, data_dir, "patients"))


def warehouse_mirror_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the warehouse and the mirror, including missed deletions."""
    mirror = read_table(spark, data_dir, "appt_mirror")
    return detect_drift(mirror, read_table(spark, data_dir, "appt_target"))


def deletion_rate_check(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Report a sync's projected deletion rate per location and slice to detect extract gaps."""
    extract = read_table(spark, data_dir, "appt_extract")
    return compute_deletion_rates(
        extract, read_table(spark, data_dir, "appt_mirror"), settings
    )


def delta_cell_changes(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """List the cell-level changes in a sync's delta, with old and new values."""
    return get_cell_changes(reconcile_folder(spark, data_dir, settings))
