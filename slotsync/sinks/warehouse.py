"""Load, merge and update the typed warehouse tables."""

import logging
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slotsync.operators.bloom import BloomFilter
from slotsync.operators.columns import with_column_exprs, select_columns
from slotsync.operators.dedup import get_latest_per_key
from slotsync.operators.filters import filter_recently_modified
from slotsync.operators.merge import changed_rows, get_patched_rows
from slotsync.operators.snapshots import filter_by_keys
from slotsync.plans.enrich import with_deletions
from slotsync.plans.records import cast_record_columns
from slotsync.schema import (
    DELETED,
    KEY,
    MERGE_COMPARE_COLUMNS,
    RECORD_SCHEMA,
    VALUES,
    VERSION_ORDER,
)
from slotsync.settings import SyncSettings
from slotsync.sinks.table import Prefilter, Table

log = logging.getLogger(__name__)

WRITE_MODES = ("fail", "append", "replace")


def validate_identifier(name: str) -> str:
    """Validate and return a dataset or table name: ASCII letters, digits and underscores only."""
    if not isinstance(name, str) or not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(f"{name!r} is not a valid dataset or table name")
    return name


@dataclass(frozen=True)
class Warehouse:
    """A dataset of tables at ``<root>/<dataset>/<table>``. A sync writes to staging and target."""

    spark: SparkSession
    root: str
    dataset: str = "scheduling"
    staging_name: str = "appt_staging"
    target_name: str = "appt_target"

    def __post_init__(self) -> None:
        for name in (self.dataset, self.staging_name, self.target_name):
            validate_identifier(name)
        if self.staging_name == self.target_name:
            raise ValueError(
                "The staging table and the target must be different tables"
            )

    def table(self, name: str) -> Table:
        """Return the named table, which may not exist yet."""
        return Table(
            self.spark, f"{self.root}/{self.dataset}/{validate_identifier(name)}"
        )

    @property
    def staging(self) -> Table:
        """The staging table, which holds changes waiting to be merged."""
        return self.table(self.staging_name)

    @property
    def target(self) -> Table:
        """The target table, with one row per appointment."""
        return self.table(self.target_name)

    def create(self, target_files: str | None = None) -> "Warehouse":
        """Create the staging and target tables, seeding the target from existing files if given."""
        self.target.create(RECORD_SCHEMA, target_files)
        self.staging.create(RECORD_SCHEMA)
        return self

    def require_tables(self) -> None:
        """Raise ``FileNotFoundError`` unless both the staging and target tables exist."""
        for name in (self.staging_name, self.target_name):
            if not self.table(name).exists():
                raise FileNotFoundError(
                    f"There is no table {self.dataset}.{name} in {self.root}"
                )

    def load(self, name: str, rows: DataFrame, mode: str = "fail") -> int:
        """Bulk-load a table and return the number of rows loaded.

        If the table exists, ``fail`` raises ``FileExistsError``, ``append`` adds the rows without
        checking keys, and ``replace`` overwrites the table.
        """
        if mode not in WRITE_MODES:
            raise ValueError(
                f"The write mode must be one of {WRITE_MODES}, not {mode!r}"
            )
        table = self.table(name)
        if mode == "fail" and table.exists():
            raise FileExistsError(f"The table {self.dataset}.{name} already exists")
        return table.append(rows) if mode == "append" else table.replace(rows)

    def merge(
        self,
        tie_break: str,
        compare_columns: Sequence[str] = tuple(MERGE_COMPARE_COLUMNS),
        staged_rows: int | None = None,
    ) -> Counter:
        """Merge the latest staged version of each appointment into the target.

        Unmatched appointments are ``inserted``. Matched ones are ``updated`` in full if any of
        ``compare_columns`` differs, even if the staged version is older. Nothing is deleted. Ties
        between versions go to the highest value in the staging column ``tie_break``. Pass
        ``staged_rows`` to skip counting the staging table.
        """
        staged_df = select_columns(self.staging.read(), tie_break, *RECORD_SCHEMA)
        latest_df = get_latest_per_key(staged_df, [KEY], [*VERSION_ORDER, tie_break])
        bloom_filter = BloomFilter.of(
            staged_df, KEY, staged_df.count() if staged_rows is None else staged_rows
        )
        return self._write_changes(
            latest_df, compare_columns, lambda rows: bloom_filter.screen(rows, KEY)
        )

    def publish(
        self, records: DataFrame, settings: SyncSettings, tie_break: str
    ) -> Counter:
        """Stage and merge recently modified records. Nothing is written if there are none.

        Records may be typed or strings; strings are cast only after filtering. Returns ``staged``,
        ``inserted`` and ``updated`` row counts.
        """
        self.require_tables()
        recent_df = filter_recently_modified(records, settings)
        if ("last_modified_date", "string") in records.dtypes:
            recent_df = cast_record_columns(
                recent_df, time_formats=settings.time_formats
            )
        recent_df = recent_df.filter(f"{KEY} IS NOT NULL")
        if recent_df.isEmpty():
            log.info("No recent rows for the warehouse")
            return Counter()
        staged_count = self.load(
            self.staging_name,
            select_columns(recent_df, tie_break, *RECORD_SCHEMA),
            "replace",
        )
        self.staging.expire()
        return Counter(
            staged=staged_count, **self.merge(tie_break, staged_rows=staged_count)
        )

    def backfill(self, records: DataFrame) -> Counter:
        """Merge records, one per appointment, regardless of age and comparing all value columns."""
        return self._write_changes(records, tuple(VALUES))

    def mark_deleted(self, ids: DataFrame) -> Counter:
        """Turn the listed appointments into tombstones, leaving their other columns alone."""
        target = self.target
        is_tombstone = (
            f"confirmation_status <=> '{DELETED}' AND done <=> 0 AND time_hours <=> 0"
        )
        to_delete_df = filter_by_keys(
            target.read().filter(f"NOT ({is_tombstone})"), ids, KEY
        )
        return target.upsert(
            with_column_exprs(with_deletions(to_delete_df, "true"), action="'updated'"),
            KEY,
        )

    def _write_changes(
        self,
        records: DataFrame,
        compare_columns: Sequence[str],
        screen: Prefilter | None = None,
    ) -> Counter:
        target = self.target
        changes_df = changed_rows(
            target.read(screen=screen),
            select_columns(records, *RECORD_SCHEMA),
            KEY,
            compare_columns,
        )
        counts = target.upsert(changes_df, KEY)
        log.info(
            "Warehouse: %d inserted, %d updated", counts["inserted"], counts["updated"]
        )
        return counts


def update_columns(
    table: Table,
    updates_df: DataFrame,
    key: str,
    order: str,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> int:
    """Apply the latest update per key to the selected columns and return the updated row count."""
    selected_columns = [
        name
        for name in updates_df.columns
        if include is None or name in (key, order, *include)
    ]
    latest_df = get_latest_per_key(
        select_columns(updates_df, *selected_columns), [key], [order]
    )
    return table.upsert(
        get_patched_rows(table.read(), latest_df, key, include, exclude), key
    )["rows"]
