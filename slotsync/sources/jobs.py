"""Batch jobs that ingest data from the scheduling service."""

from pyspark.sql import DataFrame, SparkSession

from slotsync.settings import RESPONSES_RUN_SETTINGS, SyncSettings
from slotsync.sinks.table import Table
from slotsync.sources.responses import (
    assemble_fetch,
    parse_responses,
    get_recovery_status,
)
from slotsync.sources.slices import count_fetched_per_slice
from slotsync.sources.tables import read_table
from slotsync.workspace import Workspace


def sliced_extract(
    spark: SparkSession, data_dir: str, settings: SyncSettings = RESPONSES_RUN_SETTINGS
) -> DataFrame:
    """Flatten the XML responses for a run's date slices into a table of raw appointments."""
    workspace = Workspace(spark, "extract")
    responses = read_table(spark, data_dir, "api_responses")
    fetch_result = assemble_fetch(responses, settings.slice_dates, workspace)
    extract_table = Table(spark, workspace.path("extract"))
    fetch_result.store(
        extract_table, statuses=Table(spark, workspace.path("extract_status"))
    )
    return extract_table.read()


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and report whether their requests need to be retried."""
    workspace = Workspace(spark, "quarantine")
    parsed = parse_responses(read_table(spark, data_dir, "api_responses"))
    quarantine = Table(spark, workspace.path("quarantine"))
    quarantine.replace(get_recovery_status(workspace.save(parsed.drop("records")).rows))
    return quarantine.read().selectExpr(
        "response_id", "request_id", "slice_date", "problem", "recovered"
    )


def slice_coverage(
    spark: SparkSession, data_dir: str, settings: SyncSettings = RESPONSES_RUN_SETTINGS
) -> DataFrame:
    """Plan each run's window and date slices, and count the rows fetched per slice."""
    runs = read_table(spark, data_dir, "sync_runs")
    return count_fetched_per_slice(
        runs, read_table(spark, data_dir, "appt_snapshots"), settings
    )
