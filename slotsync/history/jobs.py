"""Job entry points that analyze the snapshots and run manifests in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from slotsync.history import changes, presence
from slotsync.settings import EXTRACT_RUN_SETTINGS, SyncSettings
from slotsync.sources.tables import read_table


def _read_snapshots_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "appt_snapshots"), read_table(
        spark, data_dir, "sync_runs"
    )


def appointment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each appointment's version history, with validity periods."""
    return changes.versions(*_read_snapshots_and_runs(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointment status transitions between snapshots."""
    return changes.transitions(*_read_snapshots_and_runs(spark, data_dir))


def late_and_silent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source changes whose modification time is missing, too old or did not advance."""
    return changes.find_missed_incremental_changes(
        *_read_snapshots_and_runs(spark, data_dir)
    )


def status_before_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each appointment's state as of 24 hours before its start."""
    target_df = read_table(spark, data_dir, "appt_target")
    return changes.get_latest_snapshot_before_start(
        target_df, *_read_snapshots_and_runs(spark, data_dir)
    )


def snapshot_churn(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Count added, retained, missing and out-of-window appointments between snapshots."""
    return presence.compute_run_churn(
        *_read_snapshots_and_runs(spark, data_dir), settings
    )


def reappearing_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appointments that are missing from one or more snapshots and later reappear."""
    return presence.gaps(*_read_snapshots_and_runs(spark, data_dir))
