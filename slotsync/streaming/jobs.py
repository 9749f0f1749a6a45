"""Streaming job entry points.

Each job streams all available data from a table in the data directory, writes its output to a new
workspace, and returns the result read back from that workspace.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotsync.plans.lookups import Lookups
from slotsync.plans.sync import Destinations
from slotsync.settings import EXTRACT_RUN_SETTINGS, SyncSettings
from slotsync.sinks.copies import copy_mirror, copy_warehouse
from slotsync.sinks.table import Table
from slotsync.sources.tables import stream_table
from slotsync.streaming import changes, ingest, monitors
from slotsync.streaming.queries import StreamOptions, start_streaming_upsert
from slotsync.streaming.refills import track_refills
from slotsync.streaming.runs import IncrementalSync
from slotsync.workspace import Workspace


def _stream_options(workspace: Workspace) -> StreamOptions:
    return StreamOptions(checkpoint=workspace.path("checkpoint"))


def _workspace_table(workspace: Workspace, name: str) -> Table:
    return Table(workspace.spark, workspace.path(name))


def _materialize_aggregation(aggregated_df: DataFrame, key: Sequence[str]) -> DataFrame:
    workspace = Workspace(aggregated_df.sparkSession, "totals")
    table = _workspace_table(workspace, "totals")
    start_streaming_upsert(
        aggregated_df, table, key, _stream_options(workspace)
    ).awaitTermination()
    return table.read().drop("group_key")


def _apply_runs(
    workspace: Workspace,
    data_dir: str,
    destinations: Destinations,
    settings: SyncSettings,
    change_feed: Table | None = None,
) -> None:
    run_log = _workspace_table(workspace, "run_log")
    sync = IncrementalSync.over_folder(
        data_dir, destinations, settings, run_log, change_feed
    )
    manifests = stream_table(workspace.spark, data_dir, "sync_runs")
    sync.start(manifests, _stream_options(workspace)).awaitTermination()


def incremental_sync(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Sync the mirror and warehouse, skipping failed, empty and superseded snapshots."""
    workspace = Workspace(spark, "incremental")
    destinations = Destinations.copy_of(workspace, data_dir)
    _apply_runs(workspace, data_dir, destinations, settings)
    return destinations.read(settings.time_formats)


def incremental_change_feed(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Publish each run's new, changed and deleted appointments as an append-only change feed."""
    workspace = Workspace(spark, "feed")
    change_feed = _workspace_table(workspace, "feed")
    mirror_only = Destinations(copy_mirror(workspace, data_dir))
    _apply_runs(workspace, data_dir, mirror_only, settings, change_feed)
    return change_feed.read()


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten API responses into a landing table and return ingestion counts per slice."""
    workspace = Workspace(spark, "ingest")
    tables = [
        _workspace_table(workspace, name)
        for name in ("landing", "quarantine", "receipts")
    ]
    responses = stream_table(spark, data_dir, "api_responses")
    ingest.ingest_responses(
        responses, *tables, _stream_options(workspace)
    ).awaitTermination()
    return ingest.summarize_landing(*(table.read() for table in tables))


def stream_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich a stream of fetched rows, writing each ``fetch_seq`` exactly once."""
    workspace = Workspace(spark, "deliveries")
    table = _workspace_table(workspace, "deliveries")
    snapshots = stream_table(spark, data_dir, "appt_snapshots")
    lookups = Lookups.read(spark, data_dir)
    ingest.ingest_deliveries(
        snapshots, lookups, table, _stream_options(workspace)
    ).awaitTermination()
    return table.read()


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fetched appointments to one row per source version."""
    snapshots = stream_table(spark, data_dir, "appt_snapshots")
    return _materialize_aggregation(
        monitors.aggregate_source_versions(snapshots), monitors.VERSION_KEY
    )


def stream_fetch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the volume and data quality of fetched rows in ten-minute windows."""
    snapshots = stream_table(spark, data_dir, "appt_snapshots")
    return _materialize_aggregation(
        monitors.aggregate_fetch_quality(snapshots), monitors.PERIOD_KEY
    )


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the changes to each provider's schedule to detect bulk edits."""
    bursts = monitors.aggregate_edit_bursts(
        stream_table(spark, data_dir, "appt_staging")
    )
    return monitors.sessionize_edits(
        _materialize_aggregation(bursts, monitors.BURST_KEY)
    )


def stream_slot_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally match cancellations to the new bookings that refill their slots."""
    workspace = Workspace(spark, "refills")
    bookings = _workspace_table(workspace, "bookings")
    refills = _workspace_table(workspace, "refills")
    appointments = stream_table(spark, data_dir, "appt_target")
    track_refills(
        appointments, bookings, refills, _stream_options(workspace)
    ).awaitTermination()
    return refills.read()


def stream_warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order changes, keeping the latest streamed version of each appointment."""
    workspace = Workspace(spark, "merge")
    target = copy_warehouse(workspace, data_dir).target
    staged_changes = stream_table(spark, data_dir, "appt_staging")
    changes.upsert_latest_versions(
        staged_changes, target, _stream_options(workspace)
    ).awaitTermination()
    return target.read()


def stream_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly totals per location as appointments are moved, completed or deleted."""
    workspace = Workspace(spark, "weekly")
    current_versions = _workspace_table(workspace, "current")
    ledger = _workspace_table(workspace, "ledger")
    staged_changes = stream_table(spark, data_dir, "appt_staging")
    changes.track_weekly_totals(
        staged_changes, current_versions, ledger, _stream_options(workspace)
    ).awaitTermination()
    return changes.read_weekly_totals(ledger.read())
