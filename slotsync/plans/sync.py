"""Sync pipeline: detect changes between the extract and the mirror, and publish the delta."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from enum import Enum
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from slotsync.functions.sql import literal
from slotsync.operators.bloom import BROADCAST_KEYS
from slotsync.operators.columns import (
    aggregate,
    create_literal_df,
    with_column_exprs,
    select_columns,
)
from slotsync.plans.lookups import Lookups, deduplicate_catalog
from slotsync.plans.reconcile import get_delta, reconcile, prefilter_mirror
from slotsync.plans.records import parse_mirror
from slotsync.plans.standardize import (
    ExtractQualityReport,
    standardize,
    standardize_and_validate,
)
from slotsync.schema import KEY, RECORD_SCHEMA
from slotsync.settings import SyncSettings
from slotsync.sinks.copies import copy_mirror, copy_warehouse
from slotsync.sinks.mirror import Mirror
from slotsync.sinks.table import Table
from slotsync.sinks.warehouse import Warehouse
from slotsync.sources.responses import IncompleteFetchError, assemble_fetch
from slotsync.workspace import Workspace

log = logging.getLogger(__name__)

CHANGE_TYPES = ("new", "changed", "deleted")
DELTA_SCHEMA = {"change_type": "string", "fetch_seq": "bigint", **RECORD_SCHEMA}

_CHANGE_COUNT_EXPRS = {
    change_type: f"count_if(change_type = '{change_type}')"
    for change_type in CHANGE_TYPES
}


@dataclass(frozen=True)
class Destinations:
    """The sinks that a sync writes to. Without a warehouse, only the mirror is updated.

    ``reports`` is a directory where the unmapped status tables are persisted beyond the run.
    """

    mirror: Mirror
    warehouse: Warehouse | None = None
    reports: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str) -> "Destinations":
        """Return destinations in the ``mirror``, ``warehouse`` and ``reports`` subdirectories."""
        warehouse = Warehouse(spark, f"{base_dir}/warehouse")
        return cls(
            Mirror(spark, f"{base_dir}/mirror"), warehouse, f"{base_dir}/reports"
        )

    @classmethod
    def copy_of(cls, workspace: Workspace, data_dir: str) -> "Destinations":
        """Create isolated destinations initialized from a data directory's mirror and target."""
        return cls(
            copy_mirror(workspace, data_dir), copy_warehouse(workspace, data_dir)
        )

    def check(self) -> None:
        """Raise ``FileNotFoundError`` if a warehouse table is missing. The mirror need not exist."""
        if self.warehouse:
            self.warehouse.require_tables()

    def expire(self) -> None:
        """Delete superseded files written by this process."""
        self.mirror.table.expire()
        if self.warehouse:
            self.warehouse.target.expire()

    def read(self, time_formats: Sequence[str] = ()) -> DataFrame:
        """Read all rows as typed records, with a ``sink`` column of ``target`` or ``mirror``."""
        sink_dfs = {
            "mirror": parse_mirror(self.mirror.read(), time_formats=time_formats)
        }
        if self.warehouse:
            sink_dfs["target"] = self.warehouse.target.read()
        labelled_dfs = (
            with_column_exprs(df, sink=f"'{sink}'") for sink, df in sink_dfs.items()
        )
        return reduce(
            DataFrame.union,
            (select_columns(df, "sink", *RECORD_SCHEMA) for df in labelled_dfs),
        )


class SyncOutcome(Enum):
    """The final status of a sync run."""

    PUBLISHED = "published"
    UNCHANGED = "unchanged"
    EMPTY_EXTRACT = "empty_extract"
    STOPPED = "stopped"


@dataclass(frozen=True)
class SyncResult:
    """The outcome, delta and write metrics of a sync run.

    Attributes:
        outcome: The final status of the run.
        findings: Data quality issues found in the extract.
        delta: The changed rows; readable for as long as the run's workspace exists.
        changes: The number of changes per change type.
        warehouse: Counts of ``staged``, ``inserted`` and ``updated`` rows.
        mirror: Counts of ``updated`` and ``appended`` rows.
    """

    outcome: SyncOutcome
    findings: ExtractQualityReport
    delta: DataFrame
    changes: Counter = field(default_factory=Counter)
    warehouse: Counter = field(default_factory=Counter)
    mirror: Counter = field(default_factory=Counter)


def run_sync(
    extract_df: DataFrame,
    lookups: Lookups,
    destinations: Destinations,
    settings: SyncSettings,
    workspace: Workspace,
    on_delta: Callable[[DataFrame], object] = lambda delta_df: None,
    stop_requested: Callable[[], bool] = lambda: False,
) -> SyncResult:
    """Reconcile a complete extract with the mirror and publish the changes.

    The delta is materialized first, so that both destinations get the same rows. The mirror is
    written last because it tracks what has been published: if the run fails or stops before
    that, the next run computes the same delta, and the warehouse merge is idempotent.

    An empty extract would delete every appointment in the sync window, so it is not published
    unless the settings allow it.

    Args:
        extract_df: The raw source fields with their arrival order, ``fetch_seq``.
        lookups: The catalog, patient and insurer lookups.
        destinations: The sinks to write to. They are validated before anything is read.
        settings: The run timestamp, sync window, lookback period and locale conventions.
        workspace: Storage for intermediate results.
        on_delta: Called with a non-empty delta, before any destination is written.
        stop_requested: Checked between the warehouse and mirror writes; stops the run if true.
    """
    destinations.check()
    standardized_df, quality_report = standardize_and_validate(
        extract_df, lookups, settings, workspace, destinations.reports
    )
    if not quality_report.rows and not settings.allow_empty_extract:
        log.warning("The extract has no appointments; nothing is published")
        return SyncResult(
            SyncOutcome.EMPTY_EXTRACT,
            quality_report,
            create_literal_df(workspace.spark, DELTA_SCHEMA),
        )

    def prefilter(df: DataFrame) -> DataFrame:
        return prefilter_mirror(df, standardized_df, quality_report.rows, settings)

    mirror = destinations.mirror
    # For larger extracts the prefilter keeps every row, so an excerpt would copy the whole mirror.
    excerpt = (
        mirror.excerpt(prefilter, workspace)
        if quality_report.rows <= BROADCAST_KEYS
        else None
    )
    prefiltered_df = excerpt.rows if excerpt else mirror.read(prefilter)
    reconciled_df = reconcile(standardized_df, prefiltered_df, lookups, settings)
    delta_df, metrics = workspace.save(get_delta(reconciled_df), **_CHANGE_COUNT_EXPRS)
    change_counts = Counter(
        {change_type: metrics[change_type] for change_type in CHANGE_TYPES}
    )
    log.info("Delta: %s", dict(change_counts))
    if not change_counts.total():
        return SyncResult(SyncOutcome.UNCHANGED, quality_report, delta_df)

    on_delta(delta_df)
    warehouse_counts = Counter()
    if destinations.warehouse:
        warehouse_counts = destinations.warehouse.publish(
            delta_df, settings, tie_break="fetch_seq"
        )
    if stop_requested():
        log.warning("Stopped before the mirror was written; the next run completes it")
        return SyncResult(
            SyncOutcome.STOPPED,
            quality_report,
            delta_df,
            change_counts,
            warehouse_counts,
        )
    mirror_counts = mirror.apply(
        delta_df,
        is_new="change_type = 'new'",
        order="fetch_seq",
        known_rows=change_counts.total() - change_counts["new"],
        excerpt=excerpt,
    )
    return SyncResult(
        SyncOutcome.PUBLISHED,
        quality_report,
        delta_df,
        change_counts,
        warehouse_counts,
        mirror_counts,
    )


def run_sync_from_responses(
    responses_df: DataFrame,
    lookups: Lookups,
    destinations: Destinations,
    quarantine: Table,
    settings: SyncSettings,
    workspace: Workspace,
) -> SyncResult:
    """Run a sync from raw API responses, appending invalid responses to ``quarantine``.

    Raises:
        IncompleteFetchError: A slice or request has no valid response, or no record has an id.
            Neither destination has been written.
    """
    destinations.check()
    fetch = assemble_fetch(responses_df, settings.slice_dates, workspace)
    quarantine.append(fetch.unusable)
    fetch.require_complete()
    result = run_sync(fetch.as_extract(), lookups, destinations, settings, workspace)
    if result.outcome is SyncOutcome.EMPTY_EXTRACT:
        raise IncompleteFetchError("no record has an id")
    return result


def get_changes_outside_lookback(
    delta_df: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return the changes that the lookback filter excludes from the warehouse, with a ``reason``.

    Later syncs do not load them because they are already in the mirror; they need a backfill.
    """
    reason_expr = f"""CASE
        WHEN last_modified_date IS NULL THEN 'no_stamp'
        WHEN last_modified_date > {literal(settings.clock)} THEN 'in_future'
        ELSE 'too_old' END"""
    skipped_df = delta_df.filter(f"NOT {settings.is_recent()}")
    return select_columns(
        skipped_df, KEY, "change_type", "last_modified_date", reason=reason_expr
    )


def count_stages(
    extract_df: DataFrame,
    mirror_df: DataFrame,
    catalog_df: DataFrame,
    patients_df: DataFrame,
    insurers_df: DataFrame,
    settings: SyncSettings,
) -> DataFrame:
    """Dry-run a sync and return the ``row_count`` of each input and stage, keyed by ``metric``."""
    lookups = Lookups.from_sheets(catalog_df, patients_df, insurers_df)
    standardized_df = standardize(extract_df, lookups, settings)
    input_dfs = {
        "catalog_rows": deduplicate_catalog(catalog_df),
        "patient_rows": patients_df,
        "insurer_rows": insurers_df,
        "mirror_rows": mirror_df,
        "extract_rows": extract_df,
    }
    count_dfs = [
        aggregate(df, [], **{metric: "count(1)"}) for metric, df in input_dfs.items()
    ]
    # Count a column that reconciliation also needs, so both can reuse one standardization pass.
    count_dfs.append(aggregate(standardized_df, [], standardized="count(fetch_seq)"))
    count_dfs.append(
        aggregate(
            reconcile(standardized_df, mirror_df, lookups, settings),
            [],
            reconciled="count(1)",
            **_CHANGE_COUNT_EXPRS,
            staged=f"count_if(change_type IS NOT NULL AND {settings.is_recent()})",
            not_staged=f"count_if(change_type IS NOT NULL AND NOT {settings.is_recent()})",
        )
    )
    return reduce(
        DataFrame.union,
        (df.unpivot([], None, "metric", "row_count") for df in count_dfs),
    )
