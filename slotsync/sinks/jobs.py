"""Prebuilt jobs that write to the warehouse, the mirror or an export.

Each job writes to its own copy of the destination in a new workspace and returns the result as
read back from storage. The source tables in the data directory are never modified.
"""

from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from slotsync.operators.columns import (
    aggregate,
    cast_to_strings,
    with_column_exprs,
    select_columns,
)
from slotsync.plans.records import get_current_records
from slotsync.schema import DELETED, KEY, RECORD_SCHEMA, TABLE_SCHEMAS, VALUES
from slotsync.settings import EXTRACT_RUN_SETTINGS, SyncSettings
from slotsync.sinks import retention
from slotsync.sinks.copies import copy_mirror, copy_warehouse
from slotsync.sinks.export import TextExport
from slotsync.sinks.mirror import Mirror
from slotsync.sinks.plain_table import ExternalTable
from slotsync.sinks.table import Table
from slotsync.sinks.warehouse import Warehouse, update_columns
from slotsync.sources.tables import read_table, table_path
from slotsync.workspace import Workspace

DEFAULT_PURGE_CUTOFF = datetime(2024, 7, 1)


def _copy_warehouse_with_backlog(workspace: Workspace, data_dir: str) -> Warehouse:
    warehouse = Warehouse(workspace.spark, workspace.path("warehouse"))
    warehouse.staging.create(
        TABLE_SCHEMAS["appt_staging"], table_path(data_dir, "appt_staging")
    )
    warehouse.target.create(RECORD_SCHEMA, table_path(data_dir, "appt_target"))
    return warehouse


def warehouse_publish(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Publish the mirror's recently modified rows to the warehouse: filter, cast, stage, merge."""
    warehouse = copy_warehouse(Workspace(spark, "publish"), data_dir)
    base_version = warehouse.target.version
    warehouse.publish(
        read_table(spark, data_dir, "appt_mirror"), settings, tie_break="row_num"
    )
    return warehouse.target.read(since=base_version)


def warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a backlog with multiple versions per appointment, rewriting only changed rows."""
    warehouse = _copy_warehouse_with_backlog(Workspace(spark, "merge"), data_dir)
    base_version = warehouse.target.version
    warehouse.merge(tie_break="load_seq")
    return warehouse.target.read(since=base_version)


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the warehouse from the full mirror and return the inserted or updated rows."""
    warehouse = copy_warehouse(Workspace(spark, "backfill"), data_dir)
    base_version = warehouse.target.version
    warehouse.backfill(get_current_records(read_table(spark, data_dir, "appt_mirror")))
    return warehouse.target.read(since=base_version).filter("action <> 'kept'")


def warehouse_mark_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate only the mirror's deletions to the warehouse and return the new tombstones."""
    warehouse = copy_warehouse(Workspace(spark, "deletions"), data_dir)
    base_version = warehouse.target.version
    status_df = select_columns(
        read_table(spark, data_dir, "appt_mirror"),
        "row_num",
        KEY,
        "confirmation_status",
    )
    warehouse.mark_deleted(
        get_current_records(status_df).filter(f"confirmation_status = '{DELETED}'")
    )
    return warehouse.target.read(since=base_version).filter("action <> 'kept'")


def write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one table in fail, append and replace modes, and summarize it after each load."""
    warehouse = Warehouse(spark, Workspace(spark, "loads").path("warehouse"))
    loads = [
        ("appt_target", "fail"),
        ("appt_staging", "fail"),
        ("appt_staging", "append"),
        ("appt_staging", "replace"),
    ]
    summary_dfs = []
    for step, (source, mode) in enumerate(loads, start=1):
        try:
            warehouse.load(
                "appointments",
                select_columns(read_table(spark, data_dir, source), *RECORD_SCHEMA),
                mode,
            )
            accepted = True
        except FileExistsError:
            accepted = False
        summary_df = aggregate(
            warehouse.table("appointments").read(),
            [],
            row_count="count(1)",
            distinct_ids=f"count(DISTINCT {KEY})",
            total_hours="coalesce(sum(time_hours), 0)",
            last_modified="max(last_modified_date)",
        )
        label_exprs = (
            f"{step} AS step",
            f"'{mode}' AS write_mode",
            f"{accepted} AS accepted",
        )
        summary_dfs.append(summary_df.selectExpr(*label_exprs, "*"))
    return reduce(DataFrame.union, summary_dfs)


def column_update(
    spark: SparkSession,
    data_dir: str,
    include: tuple[str, ...] = (
        "confirmation_status",
        "done",
        "time_hours",
        "provider",
        "load_seq",
    ),
    exclude: tuple[str, ...] = ("provider",),
) -> DataFrame:
    """Update only the selected columns of the warehouse table from a batch of corrections."""
    target = copy_warehouse(Workspace(spark, "patch"), data_dir).target
    base_version = target.version
    corrections_df = read_table(spark, data_dir, "appt_staging")
    update_columns(target, corrections_df, KEY, "load_seq", include, exclude)
    return select_columns(
        target.read(since=base_version), *RECORD_SCHEMA, patched="action <> 'kept'"
    )


def upsert_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staged appointments as mirror updates or inserts without writing them."""
    mirror = copy_mirror(Workspace(spark, "split"), data_dir)
    staged_df = select_columns(
        read_table(spark, data_dir, "appt_staging"), KEY, "load_seq"
    )
    return mirror.split(staged_df, order="load_seq")


def mirror_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert appointments into the mirror, updating matched rows in place and appending the rest."""
    mirror = copy_mirror(Workspace(spark, "upsert"), data_dir)
    base_version = mirror.table.version
    mirror.upsert(read_table(spark, data_dir, "appt_staging"), order="load_seq")
    result_df = select_columns(
        mirror.table.read(since=base_version),
        "row_num",
        "action",
        *RECORD_SCHEMA,
        "stray",
    )
    return cast_to_strings(result_df, keep=["row_num"])


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch of records to the end of the mirror without checking keys."""
    mirror = copy_mirror(Workspace(spark, "append"), data_dir)
    base_version = mirror.table.version
    mirror.append(read_table(spark, data_dir, "appt_staging"), order="load_seq")
    result_df = with_column_exprs(
        mirror.table.read(since=base_version), appended="action <> 'kept'"
    )
    data_columns = (KEY, "confirmation_status", "last_modified_date", "start_date")
    return cast_to_strings(
        select_columns(result_df, "row_num", "appended", *data_columns),
        keep=["row_num", "appended"],
    )


def mirror_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the mirror, keeping the last row per appointment and preserving row order."""
    workspace = Workspace(spark, "compaction")
    mirror = copy_mirror(workspace, data_dir)
    compacted_df = mirror.compact(workspace, cells=RECORD_SCHEMA).filter(
        "row_num IS NOT NULL"
    )
    result_df = compacted_df.withColumnRenamed("row_num", "new_row_num")
    return select_columns(
        result_df, KEY, "old_row_num", "new_row_num", "copies", *VALUES
    )


def chunked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged rows in ordered chunks of 500 and summarize each written chunk."""
    export = TextExport(spark, Workspace(spark, "chunks").path("export"))
    export.write_chunks(read_table(spark, data_dir, "appt_staging"), order="load_seq")
    return export.describe_chunks("load_seq")


def warehouse_plain_table(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Publish the warehouse as an external catalog table, before and after merging the backlog."""
    workspace = Workspace(spark, "plain")
    name = name or f"appointments_{uuid4().hex}"
    warehouse = _copy_warehouse_with_backlog(workspace, data_dir)
    external_table = ExternalTable(spark, name, workspace.path("published"))
    external_table.publish(warehouse.target.read())
    warehouse.merge(tie_break="load_seq")
    external_table.publish(warehouse.target.read())
    return spark.table(name)


def storage_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace, merge and upsert, delete superseded data, and report live and stored row counts."""
    workspace = Workspace(spark, "cleanup")
    warehouse = Warehouse(spark, workspace.path("warehouse"))
    mirror = Mirror(spark, workspace.path("mirror"))
    tables = {
        "staging": warehouse.staging,
        "target": warehouse.target,
        "mirror": mirror.table,
    }
    for table, source in zip(
        tables.values(), ("appt_target", "appt_target", "appt_mirror")
    ):
        table.replace(read_table(spark, data_dir, source))

    backlog_df = read_table(spark, data_dir, "appt_staging")
    warehouse.staging.replace(backlog_df)
    warehouse.merge(tie_break="load_seq")
    mirror.upsert(backlog_df, order="load_seq")
    for table in tables.values():
        retention.clean_up(table)
    return retention.build_storage_report(tables)


def inactive_patient_purge(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_PURGE_CUTOFF
) -> DataFrame:
    """Purge patients inactive since ``cutoff`` from all four tables and return a purge report."""
    workspace = Workspace(spark, "purge")
    sources = {
        "target": "appt_target",
        "staging": "appt_staging",
        "mirror": "appt_mirror",
        "sheet": "patients",
    }
    tables = {name: Table(spark, workspace.path(name)) for name in sources}
    for name, source in sources.items():
        tables[name].replace(read_table(spark, data_dir, source))
    inactive_df = workspace.save(retention.find_inactive_patients(tables, cutoff)).rows
    retention.purge_patients(tables, inactive_df)
    return inactive_df
