"""The text mirror: the staff-facing sheet, which also holds the state of the last sync run."""

import logging
from collections import Counter
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from slotsync.functions.cells import plain_id
from slotsync.operators.bloom import BloomFilter
from slotsync.operators.columns import (
    cast_to_strings,
    align_to_schema,
    create_literal_df,
    with_column_exprs,
    select_columns,
    require_columns,
)
from slotsync.operators.dedup import get_latest_per_key
from slotsync.operators.filters import filter_nonempty_keys
from slotsync.operators.joins import attach
from slotsync.operators.merge import classify_upserts
from slotsync.operators.numbering import add_row_numbers
from slotsync.schema import KEY, MIRROR_SCHEMA, RECORD_SCHEMA, VALUES, string_schema
from slotsync.sinks.table import Prefilter, Table
from slotsync.sources.sheets import FIRST_DATA_ROW
from slotsync.workspace import Workspace

log = logging.getLogger(__name__)

# Stored with each compacted row so that data and lineage can be read back without a join.
_LINEAGE_COLUMNS = ("_old_row_num", "_copies")


class MirrorSubset(NamedTuple):
    """Materialized rows from one mirror version, with their maximum ``row_num``."""

    rows: DataFrame
    version: int
    last_row: int | None


class Mirror:
    """A table of text cells, ordered by ``row_num``, that users also edit manually.

    IDs may therefore be duplicated, padded or missing, and there may be extra columns. Writes
    preserve these edits, except in the rows that they target.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = Table(spark, path)

    def read(self, screen: Prefilter | None = None) -> DataFrame:
        """Read the mirror with at least the record columns, optionally prefiltered by ``screen``.

        Returns an empty DataFrame if the mirror does not exist.
        """
        if not self.table.exists():
            return create_literal_df(self.spark, MIRROR_SCHEMA)
        return align_to_schema(
            self.table.read(screen=screen), {**MIRROR_SCHEMA, **self.table.columns}
        )

    def excerpt(self, screen: Prefilter, workspace: Workspace) -> MirrorSubset:
        """Materialize the rows that pass ``screen`` so a job can compare and then update them."""
        version = self.table.version
        subset_df, metrics = workspace.save(self.read(screen), last_row="max(row_num)")
        return MirrorSubset(subset_df, version, metrics["last_row"])

    def split(self, records: DataFrame, order: str) -> DataFrame:
        """Return each appointment's latest record, with ``action`` ``updated`` or ``inserted``."""
        require_columns(records, [KEY, order], "The batch for the mirror")
        latest_df = get_latest_per_key(
            records.filter(f"{KEY} IS NOT NULL"), [KEY], [order]
        )
        return classify_upserts(
            select_columns(self.read(), appt_id=plain_id(KEY)), latest_df, KEY
        )

    def upsert(self, records: DataFrame, order: str) -> Counter:
        """Update all rows of existing appointments in place and append new appointments.

        Records are deduplicated to the latest per appointment by the numeric column ``order``,
        and new rows are appended in that order. Returns ``updated`` and ``appended`` row counts.
        """
        with Workspace(self.spark, "mirror") as workspace:
            classified_df = workspace.save(self.split(records, order)).rows
            return self.apply(classified_df, "action = 'inserted'", order)

    def apply(
        self,
        records: DataFrame,
        is_new: str,
        order: str,
        known_rows: int | None = None,
        excerpt: MirrorSubset | None = None,
    ) -> Counter:
        """Upsert materialized records, one per appointment, using ``is_new`` to identify inserts.

        Pass ``known_rows`` to skip counting the updates. An ``excerpt`` containing every row of
        the updated appointments avoids a mirror scan, unless the mirror has since been written to.
        """
        if excerpt and excerpt.version != self.table.version:
            excerpt = None
        self.table.widen(MIRROR_SCHEMA)
        extra_columns = [
            name for name in self.table.columns if name not in MIRROR_SCHEMA
        ]
        updates_df = _to_sheet_cells(records.filter(f"NOT ({is_new})"))
        bloom_filter = BloomFilter.of(
            updates_df, KEY, updates_df.count() if known_rows is None else known_rows
        )
        prefilter = partial(bloom_filter.screen, key=plain_id(KEY))
        candidates_df = (
            prefilter(excerpt.rows) if excerpt else self.table.read(screen=prefilter)
        )
        positions_df = select_columns(
            candidates_df, "row_num", *extra_columns, appt_id=plain_id(KEY)
        )
        matched_df = attach(positions_df, updates_df, [KEY], "inner")
        known_row_num = excerpt.last_row if excerpt else None
        appended_df = self._numbered(records.filter(is_new), order, known_row_num)
        changes_df = with_column_exprs(matched_df, action="'updated'").unionByName(
            appended_df, allowMissingColumns=True
        )
        counts = self.table.upsert(changes_df, "row_num")
        log.info(
            "Mirror: %d updated, %d appended", counts["updated"], counts["appended"]
        )
        return counts

    def append(self, records: DataFrame, order: str) -> int:
        """Append all records in the given order without checking IDs, and return the row count."""
        self.table.widen(MIRROR_SCHEMA)
        return self.table.append(self._numbered(records, order))

    def compact(self, workspace: Workspace, cells: Iterable[str] = ()) -> DataFrame:
        """Deduplicate to the last row per appointment and renumber the rows consecutively.

        Drops extra columns and rows without an ID. Returns the rewritten rows with their new
        ``row_num``, ``old_row_num``, occurrence count (``copies``) and the columns in ``cells``.
        """
        keyed_df = filter_nonempty_keys(
            select_columns(self.read(), "row_num", *VALUES, appt_id=plain_id(KEY)), KEY
        )
        keyed_df = keyed_df.withColumnRenamed("row_num", "_old_row_num")
        # Number the IDs separately so the value columns are shuffled only once, by ID.
        positions_df = get_latest_per_key(
            select_columns(keyed_df, KEY, "_old_row_num"), [KEY], ["_old_row_num"]
        )
        saved_positions_df = workspace.save(positions_df).rows
        row_numbers_df = select_columns(
            add_row_numbers(
                saved_positions_df, "_old_row_num", "row_num", FIRST_DATA_ROW
            ),
            KEY,
            "row_num",
        )
        latest_df = get_latest_per_key(
            keyed_df, [KEY], ["_old_row_num"], _copies="count(1)"
        )
        numbered_df = select_columns(
            latest_df.join(row_numbers_df.hint("merge"), KEY),
            *MIRROR_SCHEMA,
            *_LINEAGE_COLUMNS,
        )
        self.table.replace(
            cast_to_strings(numbered_df, keep=["row_num", *_LINEAGE_COLUMNS]),
            notes=_LINEAGE_COLUMNS,
        )
        compacted_df = self.table.read(
            notes=dict(select_columns(numbered_df, *_LINEAGE_COLUMNS).dtypes)
        )
        return select_columns(
            compacted_df,
            "row_num",
            *cells,
            old_row_num="_old_row_num",
            copies="_copies",
        )

    def _numbered(
        self, records: DataFrame, order: str, known_row_num: int | None = None
    ) -> DataFrame:
        max_row_num = self.table.greatest("row_num", at_least=known_row_num)
        start = FIRST_DATA_ROW if max_row_num is None else max_row_num + 1
        numbered_df = add_row_numbers(records, order, "row_num", start)
        return with_column_exprs(
            _to_sheet_cells(numbered_df, "row_num"), action="'appended'"
        )


def _to_sheet_cells(records: DataFrame, *keep: str) -> DataFrame:
    dtypes = dict(records.dtypes)
    return cast_to_strings(
        align_to_schema(
            records, {**{name: dtypes[name] for name in keep}, **RECORD_SCHEMA}
        ),
        keep,
    )


def append_with_schema_evolution(table: Table, records: DataFrame) -> int:
    """Append records as strings to a table with an older schema, matching columns by name.

    The table gains all record columns in schema order, even if the batch is empty. Extra
    columns from the table and the records follow, with their types unchanged.
    """
    string_df = cast_to_strings(
        records, keep=[name for name in records.columns if name not in RECORD_SCHEMA]
    )
    table.widen(
        {**string_schema(RECORD_SCHEMA), **table.columns, **dict(string_df.dtypes)}
    )
    return table.append(string_df)
