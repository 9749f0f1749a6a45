"""Built-in approximate query jobs for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from slotsync.estimates import sketches
from slotsync.settings import EXTRACT_RUN_SETTINGS, SyncSettings
from slotsync.sinks.table import Table
from slotsync.sources.tables import read_table
from slotsync.workspace import Workspace


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per location and month, with subtotals and a grand total."""
    return sketches.estimate_distinct_patients(
        read_table(spark, data_dir, "appt_target")
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 lead times from booking to visit for each service."""
    return sketches.estimate_lead_time_quantiles(
        read_table(spark, data_dir, "appt_target")
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder patients and other heavy-hitter keys in the snapshots."""
    return sketches.find_frequent_keys(read_table(spark, data_dir, "appt_snapshots"))


def approx_run_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-run and cumulative distinct appointment counts from stored sketches."""
    sketch_table = Table(spark, Workspace(spark, "summaries").path("runs"))
    snapshots = read_table(spark, data_dir, "appt_snapshots")
    sketch_table.upsert(sketches.build_run_sketches(snapshots), "run_at")
    return sketches.estimate_cumulative_id_counts(sketch_table.read())


def approx_vanished_ids(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Find mirror appointments missing from the extract using a Bloom filter."""
    extract = read_table(spark, data_dir, "appt_extract")
    mirror = read_table(spark, data_dir, "appt_mirror")
    return sketches.estimate_vanished_appointments(extract, mirror, settings.window)
