"""Data retention: clean up superseded data and purge long-inactive patients."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from slotsync.functions.cells import patient_number, plain_id
from slotsync.functions.sql import prevent_inlining, literal
from slotsync.operators.columns import (
    aggregate,
    align_to_schema,
    cast_columns,
    with_column_exprs,
    select_columns,
)
from slotsync.operators.joins import attach, broadcast_if_small
from slotsync.schema import DELETED, KEY
from slotsync.sinks.table import Table

_PATIENT_NUMBER_EXPR = patient_number(plain_id("patient_id"))


def clean_up(table: Table) -> list[str]:
    """Compact the table, delete unused directories written by this process, and return their paths.

    Safe to interrupt at any point: files are deleted only once the table no longer references them.
    """
    table.compact()
    return table.expire()


def build_storage_report(tables: Mapping[str, Table]) -> DataFrame:
    """Report live and physically stored row counts for each appointment table."""

    def summarize_table(name: str, table: Table) -> DataFrame:
        live_df = select_columns(table.read(), KEY, "confirmation_status", live="true")
        stored_df = select_columns(table.stored_rows(), live="false")
        counts_df = aggregate(
            live_df.unionByName(stored_df, allowMissingColumns=True),
            [],
            live_rows="count_if(live)",
            distinct_ids=f"count(DISTINCT nullif({KEY}, ''))",
            deleted_rows=f"count_if(confirmation_status = '{DELETED}')",
            stored_rows="count_if(NOT live)",
        )
        return counts_df.selectExpr(f"{literal(name)} AS table_name", "*")

    return reduce(DataFrame.union, (summarize_table(*item) for item in tables.items()))


def find_inactive_patients(tables: Mapping[str, Table], cutoff: datetime) -> DataFrame:
    """Return patients whose overall latest start is before ``cutoff``, with row counts per table.

    ``start_date`` may be a string column or absent. Patients with no parseable start are excluded.
    """

    def read_visits(name: str, table: Table) -> DataFrame:
        aligned_df = align_to_schema(
            table.read(), {"patient_id": "string", "start_date": "timestamp_ntz"}
        )
        typed_df = cast_columns(aligned_df, {"start_date": "timestamp_ntz"})
        return with_column_exprs(
            typed_df,
            origin=literal(name),
            patient_number=prevent_inlining(_PATIENT_NUMBER_EXPR),
        )

    visits_df = reduce(DataFrame.union, (read_visits(*item) for item in tables.items()))
    patients_df = aggregate(
        visits_df.filter("patient_number IS NOT NULL"),
        ["patient_number"],
        last_start="max(start_date)",
        **{f"{name}_rows": f"count_if(origin = {literal(name)})" for name in tables},
    )
    return patients_df.filter(f"last_start < {literal(cutoff)}")


def purge_patients(tables: Mapping[str, Table], patients_df: DataFrame) -> list[str]:
    """Rewrite the tables without the patients in ``patients_df`` and delete the old files.

    ``patients_df`` must be materialized; if interrupted, retry with the same DataFrame. Returns
    directories from earlier runs that may still contain purged rows. The purge is complete only
    once those have been deleted.
    """
    purge_keys_df = broadcast_if_small(
        select_columns(patients_df, _patient="patient_number")
    )
    for table in tables.values():
        keyed_df = with_column_exprs(table.read(), _patient=_PATIENT_NUMBER_EXPR)
        table.replace(
            attach(keyed_df, purge_keys_df, ["_patient"], "left_anti").drop("_patient")
        )
        table.expire()
    return [path for table in tables.values() for path in table.unused_paths()]
