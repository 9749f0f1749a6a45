"""Incrementally sync each snapshot as its manifest arrives.

Deletes are inferred from missing records, so only complete snapshots can be applied. The stream
therefore consumes the manifests of finished runs rather than the fetched rows.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from slotsync.functions.sql import literal, literals
from slotsync.history.sightings import COMPLETE
from slotsync.operators.columns import (
    aggregate,
    create_literal_df,
    with_column_exprs,
    select_columns,
)
from slotsync.plans.lookups import Lookups
from slotsync.plans.sync import Destinations, SyncOutcome, run_sync
from slotsync.schema import RECORD_SCHEMA
from slotsync.settings import SyncSettings
from slotsync.sinks.table import BatchId, Table
from slotsync.sources.tables import read_table
from slotsync.streaming.queries import StreamOptions, for_each_batch
from slotsync.workspace import Workspace

log = logging.getLogger(__name__)

APPLIED = "applied"
RUN_LOG_SCHEMA = {
    "run_at": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
    "decision": "string",
}
CHANGE_FEED_SCHEMA = {
    "run_at": "timestamp_ntz",
    "change_type": "string",
    **RECORD_SCHEMA,
}


class _SharedInputs(NamedTuple):
    """Inputs computed once and shared by all runs in a micro-batch."""

    fetch_ranges: dict[datetime, str]
    lookups: Lookups


@dataclass(frozen=True)
class IncrementalSync:
    """Keeps the destinations up to date as new snapshots arrive.

    Attributes:
        read_snapshots: Reads the fetched rows of all runs. Called for each run to pick up new
            files.
        read_lookups: Reads the lookup tables, once per micro-batch of manifests.
        destinations: The sinks that each run publishes to.
        settings: The window and look-back days. Each run's ``run_at`` overrides the clock.
        run_log: Records each manifest's ``decision``: either ``applied`` or a skip reason
            (``failed``, ``overtaken`` or ``empty``).
        feed: Optional change feed. Each applied run's delta is appended exactly once.
    """

    read_snapshots: Callable[[], DataFrame]
    read_lookups: Callable[[], Lookups]
    destinations: Destinations
    settings: SyncSettings
    run_log: Table
    feed: Table | None = None

    @classmethod
    def over_folder(
        cls,
        data_dir: str,
        destinations: Destinations,
        settings: SyncSettings,
        run_log: Table,
        feed: Table | None = None,
    ) -> "IncrementalSync":
        """Create a sync that reads its snapshots and lookup tables from ``data_dir``."""
        read_snapshots = partial(read_table, run_log.spark, data_dir, "appt_snapshots")
        read_lookups = partial(Lookups.read, run_log.spark, data_dir)
        return cls(read_snapshots, read_lookups, destinations, settings, run_log, feed)

    def start(self, manifests_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a streaming query that applies runs in the order their manifests landed."""
        self.destinations.check()
        self.run_log.widen(RUN_LOG_SCHEMA)
        if self.feed:
            self.feed.widen(CHANGE_FEED_SCHEMA)
        return for_each_batch(
            manifests_df, lambda batch_df, _: self.apply(batch_df), options
        )

    def apply(self, manifests_df: DataFrame) -> None:
        """Process every manifest not yet in the run log, collecting one small row per run.

        A run is logged only after it is published. If interrupted before then, it is retried,
        and the retry writes only the missing output.
        """
        run_log_df = self.run_log.read()
        latest_run_at = (
            run_log_df.filter(f"decision = '{APPLIED}'")
            .selectExpr("max(run_at)")
            .first()[0]
        )
        pending = manifests_df.join(run_log_df, "run_at", "left_anti").collect()
        eligible_runs = [
            manifest.run_at
            for manifest in pending
            if not _get_skip_reason(manifest, latest_run_at)
        ]
        with Workspace(self.run_log.spark, "batch") as workspace:
            shared_inputs = (
                self._shared_inputs(eligible_runs, workspace) if eligible_runs else None
            )
            for manifest in sorted(
                pending, key=lambda row: (row.landed_at, row.run_at)
            ):
                decision = _get_skip_reason(manifest, latest_run_at) or self._decide(
                    manifest, shared_inputs
                )
                log.info("Run of %s: %s", manifest.run_at, decision)
                entry = (manifest.run_at, manifest.landed_at, decision)
                self.run_log.append(
                    create_literal_df(self.run_log.spark, RUN_LOG_SCHEMA, [entry])
                )
                if decision == APPLIED:
                    latest_run_at = manifest.run_at

    def _shared_inputs(
        self, run_timestamps: Sequence[datetime], workspace: Workspace
    ) -> _SharedInputs:
        predicates = _build_fetch_seq_predicates(self.read_snapshots(), run_timestamps)
        lookups = self.read_lookups()
        return _SharedInputs(
            predicates, lookups.saved(workspace) if len(predicates) > 1 else lookups
        )

    def _decide(self, manifest: Row, shared_inputs: _SharedInputs) -> str:
        self.destinations.expire()
        snapshot_df = self.read_snapshots().filter(
            f"run_at = {literal(manifest.run_at)}"
        )
        snapshot_df = snapshot_df.filter(
            shared_inputs.fetch_ranges.get(manifest.run_at, "false")
        )
        with Workspace(self.run_log.spark, "run") as workspace:
            result = run_sync(
                # Increase parallelism: a run spans few files, and cleaning costs far more than a shuffle.
                snapshot_df.repartition("fetch_seq"),
                shared_inputs.lookups,
                self.destinations,
                replace(self.settings, clock=manifest.run_at),
                workspace,
                on_delta=lambda delta_df: self._add_to_feed(delta_df, manifest.run_at),
            )
        return "empty" if result.outcome is SyncOutcome.EMPTY_EXTRACT else APPLIED

    def _add_to_feed(self, delta_df: DataFrame, run_at: datetime) -> None:
        if self.feed:
            batch_id = BatchId(
                "runs", (run_at - datetime.min) // timedelta(microseconds=1)
            )
            self.feed.append(
                select_columns(
                    with_column_exprs(delta_df, run_at=literal(run_at)),
                    *CHANGE_FEED_SCHEMA,
                ),
                batch_id,
            )


def _get_skip_reason(manifest: Row, latest_run_at: datetime | None) -> str | None:
    if manifest.outcome != COMPLETE:
        return "failed"
    if latest_run_at is not None and manifest.run_at <= latest_run_at:
        return "overtaken"
    return None


def _build_fetch_seq_predicates(
    snapshots_df: DataFrame, run_timestamps: Sequence[datetime]
) -> dict[datetime, str]:
    """Build a ``fetch_seq`` range predicate covering all rows of each non-empty finished run.

    Spark cannot prune Parquet row groups on ``timestamp_ntz``, so filtering on ``run_at`` alone would
    scan every stored run each time. It can prune on a number, and runs are stored in arrival order.
    """
    filtered_df = snapshots_df.filter(f"run_at IN ({literals(run_timestamps)})")
    fetch_seq_df = select_columns(
        filtered_df, "fetch_seq", run_at="cast(run_at AS timestamp_ntz)"
    )
    ranges_df = aggregate(
        fetch_seq_df, ["run_at"], first="min(fetch_seq)", last="max(fetch_seq)"
    )
    return {
        run_at: f"fetch_seq BETWEEN {literal(min_seq)} AND {literal(max_seq)} OR fetch_seq IS NULL"
        for run_at, min_seq, max_seq in ranges_df.collect()
    }
