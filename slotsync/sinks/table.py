"""A versioned Parquet table that supports replace, append and upsert with concurrent readers."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotsync.files import Folder
from slotsync.functions.sql import Value, literal, quoted
from slotsync.operators.columns import (
    create_literal_df,
    with_column_exprs,
    select_columns,
)
from slotsync.schema import Columns, to_ddl
from slotsync.sinks.buckets import read_bucketed, write_bucketed
from slotsync.sinks.versions import VersionLog
from slotsync.workspace import observe_metrics

ACTIONS = ("inserted", "updated", "appended")

# Per-row metadata: write version, action, and whether it supersedes older rows with the same key.
_METADATA_COLUMNS = {"_written": "int", "action": "string", "_hides": "boolean"}

Prefilter = Callable[[DataFrame], DataFrame]
"""Filters out rows that a reader does not need, leaving all columns unchanged."""


class BatchId(NamedTuple):
    """Identifies one batch from a recurring writer so that replays can be detected."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Part:
    path: str
    size: int
    hiding_key_bytes: int = 0


@dataclass(frozen=True)
class _State:
    version: int
    columns: dict[str, str] = field(default_factory=dict)
    parts: Sequence[_Part] = ()
    key: str | None = None
    buckets: int | None = None
    batches: dict[str, int] = field(default_factory=dict)


class Table:
    """A merge-on-read table stored as a list of Parquet directories, called parts.

    Plain Parquet has no ``MERGE``, and rewriting a large table for a small change is wasteful.
    An upsert therefore adds a part whose rows supersede earlier rows with the same key. Above
    ``max_parts``, the newest parts of similar size are compacted without affecting query results.

    Upserted keys are broadcast up to ``broadcast_bytes``. Above that, reads shuffle the table,
    unless it has been bucketed on its key with ``bucket_by``. Either way, there is one task per
    ``task_bytes`` of stored data.

    Appended and upserted rows may include an ``action``, one of ``ACTIONS``. It is counted and
    stored with the rows, but is not part of the table schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_parts: int = 16,
        broadcast_bytes: int = 64 << 20,
        task_bytes: int = 128 << 20,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._max_parts = max_parts
        self._broadcast_bytes = broadcast_bytes
        self._task_bytes = task_bytes
        self._versions = VersionLog(spark, self.path)

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._state().version

    @property
    def columns(self) -> Columns:
        """The table schema; empty if the table does not exist."""
        return self._state().columns

    def exists(self) -> bool:
        """Return whether any version has been committed, even one with only a schema."""
        return self.version > 0

    def has_applied(self, batch: BatchId) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return batch.number <= self._state().batches.get(batch.writer, -1)

    def read(
        self,
        since: int | None = None,
        screen: Prefilter | None = None,
        notes: Columns | None = None,
    ) -> DataFrame:
        """Read the current snapshot, which is unaffected by later writes until ``expire`` runs.

        If ``since`` is an earlier version, an ``action`` column holds the action of each row
        written after that version, and ``kept`` for all other rows.

        ``screen`` prefilters stored rows, including superseded ones, before any shuffle.
        ``notes`` adds auxiliary columns stored by ``replace``; they are null for other rows.
        """
        state = self._existing_state()
        state = replace(state, columns={**state.columns, **(notes or {})})
        action_exprs = (
            {}
            if since is None
            else {"action": f"if(_written > {since}, action, 'kept')"}
        )
        return select_columns(
            self._visible(state, state.parts, screen), *state.columns, **action_exprs
        )

    def greatest(self, column: str, at_least: Value = None) -> Any:
        """Return the maximum value of a column in the current rows, or ``None`` if there is none.

        ``at_least`` must be a value present in a current row. It lets Parquet statistics skip
        row groups that contain no greater value.
        """
        state = self._existing_state()
        # A superseded row has the same key as its replacement, so a raw scan gives the same max key.
        read_parts = self._scan if column == state.key else self._visible
        rows = read_parts(state, state.parts)
        if at_least is not None:
            rows = rows.filter(f"{quoted(column)} > {literal(at_least)}")
        max_value = rows.selectExpr(f"max({quoted(column)})").first()[0]
        return at_least if max_value is None else max_value

    def create(self, columns: Columns, files: str | None = None) -> "Table":
        """Create the table, empty or from Parquet ``files`` that are neither copied nor modified."""
        source_folders = [Folder(self.spark, files)] if files else []
        parts = [_Part(folder.path, folder.size()) for folder in source_folders]
        self._publish(_State(version=0), columns=dict(columns), parts=parts)
        return self

    def widen(self, columns: Columns) -> None:
        """Evolve the schema to start with ``columns``. New columns are null for existing rows."""
        state = self._state()
        merged_schema = {**columns, **state.columns}
        self._check_fit(merged_schema, columns)
        if list(merged_schema) != list(state.columns):
            self._publish(state, columns=merged_schema)

    def replace(self, rows: DataFrame, notes: Iterable[str] = ()) -> int:
        """Overwrite the table with ``rows``, which may be read from it, and return the row count.

        Bucketing is preserved if the rows still have the key column. The auxiliary columns in
        ``notes`` are stored until these rows are rewritten, but are not part of the table schema.
        """
        state = replace(
            self._state(),
            columns=_check_no_reserved_columns(dict(rows.drop(*notes).dtypes)),
        )
        if not state.buckets or state.key not in state.columns:
            state = replace(state, key=None, buckets=None)
        part, counts = self._write_part(state, rows, hides=False)
        self._publish(state, parts=[part])
        return counts["rows"]

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> int:
        """Append rows without checking keys and return the count. A replayed ``batch`` is a no-op."""
        return self._add(rows, None, batch)["rows"]

    def upsert(
        self, rows: DataFrame, key: str, batch: BatchId | None = None
    ) -> Counter:
        """Upsert rows by ``key``, which must be unique and non-null in the input.

        Returns the total count under ``rows`` and a count per action.
        """
        return self._add(rows, key, batch)

    def bucket_by(self, key: str) -> None:
        """Rewrite the table bucketed by its key so that reads and merges avoid shuffling it.

        Later parts use the same bucketing. Each full compaction recomputes the bucket count.
        """
        state = self._existing_state()
        self._check_key(state, key)
        self._merge_parts(state, 0, key=key, buckets=1)

    def compact(self) -> None:
        """Compact all parts into one, dropping superseded rows."""
        state = self._existing_state()
        if len(state.parts) > 1:
            self._merge_parts(state, 0)

    def unused_paths(self) -> list[str]:
        """List directories of superseded or incomplete writes."""
        referenced_paths = {part.path for part in self._state().parts}
        return [
            path for path in self._versions.data_paths() if path not in referenced_paths
        ]

    def expire(self) -> list[str]:
        """Delete unused directories written by this process and return their paths.

        Directories from earlier runs remain in ``unused_paths`` for a retention policy to delete.
        """
        return self._versions.remove_own(self.unused_paths())

    def stored_rows(self) -> DataFrame:
        """Read all physically stored rows, including superseded rows and those in unused files."""
        state = self._existing_state()
        paths = {*self._versions.data_paths(), *(part.path for part in state.parts)}
        return self.spark.read.schema(to_ddl(state.columns)).parquet(*paths)

    def _state(self) -> _State:
        state = _State(**self._versions.latest())
        return replace(state, parts=[_Part(**part) for part in state.parts])

    def _existing_state(self) -> _State:
        state = self._state()
        if not state.version:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return state

    def _tasks(self, parts: Sequence[_Part]) -> int:
        return sum(part.size for part in parts) // self._task_bytes + 1

    def _scan(self, state: _State, parts: Sequence[_Part]) -> DataFrame:
        columns = {**state.columns, **_METADATA_COLUMNS}
        paths = [part.path for part in parts]
        if not parts:
            return create_literal_df(self.spark, columns)
        if not state.buckets:
            return self.spark.read.schema(to_ddl(columns)).parquet(*paths)
        bucket_spec = (columns, state.key, state.buckets)
        return reduce(
            DataFrame.union,
            (read_bucketed(self.spark, path, *bucket_spec) for path in paths),
        )

    def _visible(
        self, state: _State, parts: Sequence[_Part], screen: Prefilter | None = None
    ) -> DataFrame:
        """Read consecutive parts, excluding rows superseded by a later row in those parts."""
        rows = self._scan(state, parts)
        delta_parts = [p for p in parts[1:] if p.hiding_key_bytes]
        if screen:
            rows = screen(rows)
        if not delta_parts:
            return rows
        key = quoted(state.key)
        upsert_keys_df = select_columns(
            self._scan(state, delta_parts).filter("_hides"),
            _key=key,
            _patched="_written",
        )
        if sum(part.hiding_key_bytes for part in delta_parts) <= self._broadcast_bytes:
            upsert_keys_df = F.broadcast(upsert_keys_df)
        elif not state.buckets:
            num_partitions = self._tasks(parts)
            rows = rows.repartition(num_partitions, key)
            upsert_keys_df = upsert_keys_df.repartition(num_partitions, "_key")
        is_superseded = F.expr(f"{key} = _key AND coalesce(_written, 0) < _patched")
        return rows.join(upsert_keys_df, is_superseded, "left_anti")

    def _add(self, rows: DataFrame, key: str | None, batch: BatchId | None) -> Counter:
        if batch and self.has_applied(batch):
            return Counter()
        state = self._state()
        incoming_schema = _check_no_reserved_columns(
            {name: dtype for name, dtype in rows.dtypes if name != "action"}
        )
        self._check_fit(state.columns or incoming_schema, incoming_schema)
        self._check_key(state, key)
        state = replace(
            state, columns=state.columns or incoming_schema, key=key or state.key
        )

        versioned_df = with_column_exprs(
            rows, _written=str(state.version + 1), _hides=str(bool(key))
        )
        part, counts = self._write_part(
            state, versioned_df, hides=bool(key and state.parts)
        )
        if counts["rows"] or batch or not state.version:
            state = self._publish(
                state,
                parts=[*state.parts, part] if counts["rows"] else state.parts,
                batches=state.batches | dict([batch] if batch else []),
            )
        if not counts["rows"]:
            self._versions.remove_own([part.path])
        if len(state.parts) > self._max_parts:
            self._merge_parts(state, _find_compaction_start(state.parts))
        return counts

    def _merge_parts(self, state: _State, start: int, **bucket_spec: object) -> None:
        """Compact the parts from ``start`` onward, preserving each row's version and action."""
        rows = self._visible(state, state.parts[start:])
        state = replace(state, **bucket_spec)
        if state.buckets and not start:
            state = replace(state, buckets=self._tasks(state.parts))
        elif not state.buckets:
            rows = rows.coalesce(self._tasks(state.parts[start:]))
        part, _ = self._write_part(state, rows, hides=bool(state.key and start))
        self._publish(state, parts=[*state.parts[:start], part])

    def _write_part(
        self, state: _State, rows: DataFrame, hides: bool
    ) -> tuple[_Part, Counter]:
        path = self._versions.new_data_path()
        actions = ACTIONS if "action" in rows.columns else ()
        metric_exprs = {action: f"count_if(action = '{action}')" for action in actions}
        if hides:
            # Each broadcast row has about 32 bytes of overhead in addition to its key.
            metric_exprs["keys"] = (
                f"sum(if(_hides, 32 + octet_length(string({quoted(state.key)})), 0))"
            )
        if state.buckets:
            rows, observation = observe_metrics(
                rows.repartition(state.buckets, state.key), **metric_exprs
            )
            write_bucketed(rows, path, state.key, state.buckets)
        else:
            rows, observation = observe_metrics(rows, **metric_exprs)
            rows.write.parquet(path)
        counts = Counter(observation.get)
        return (
            _Part(path, Folder(self.spark, path).size(), counts.pop("keys", 0) or 0),
            counts,
        )

    def _publish(self, state: _State, **changes: object) -> _State:
        new_state = replace(state, version=state.version + 1, **changes)
        _check_no_reserved_columns(new_state.columns)
        self._versions.publish(asdict(new_state))
        return new_state

    def _check_fit(self, table_schema: Columns, incoming_schema: Columns) -> None:
        mismatches = [
            f"{name} {dtype}"
            for name, dtype in incoming_schema.items()
            if table_schema.get(name) != dtype
        ]
        if mismatches:
            raise ValueError(
                f"The table at {self.path} has no columns {', '.join(mismatches)}"
            )

    def _check_key(self, state: _State, key: str | None) -> None:
        if key and state.key not in (None, key):
            raise ValueError(
                f"The table at {self.path} is keyed by {state.key}, not by {key}"
            )


def _check_no_reserved_columns(columns: dict[str, str]) -> dict[str, str]:
    for name in _METADATA_COLUMNS.keys() & columns.keys():
        raise ValueError(f"A table cannot have a column named {name}")
    return columns


def _find_compaction_start(parts: Sequence[_Part]) -> int:
    """Return the index of the first part to include in a size-tiered compaction.

    Starts with the last two parts and adds each preceding part while it is at most twice the size
    selected so far. The number of rewrites per row thus grows logarithmically with table size.
    """
    start = len(parts) - 2
    while start and parts[start - 1].size <= 2 * sum(
        part.size for part in parts[start:]
    ):
        start -= 1
    return start
