"""Lookup tables built from the manually maintained catalog, patient and insurer sheets.

Each lookup has one ``lookup_value`` per ``lookup_key``. Keys match exactly and empty keys are
ignored. For duplicate keys, the last row is kept even if its value is empty.
"""

from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from slotsync.functions.cells import patient_number, plain_id, read_integer
from slotsync.functions.sql import literal
from slotsync.functions.text import blank_to_null
from slotsync.operators.columns import (
    create_literal_df,
    with_column_exprs,
    select_columns,
    require_columns,
)
from slotsync.operators.dedup import deduplicate_keep_first, get_latest_per_key
from slotsync.operators.filters import filter_nonempty_keys
from slotsync.schema import TABLE_SCHEMAS
from slotsync.sources.tables import read_table
from slotsync.workspace import Workspace

# Statuses that count as completed unless overridden by the catalog.
DEFAULT_DONE_BY_STATUS = {"Check-Out": 1, "Check-out": 1}


def deduplicate_catalog(catalog_df: DataFrame) -> DataFrame:
    """Drop duplicate rows, keeping the first so a duplicate cannot override intervening rows."""
    require_columns(catalog_df, TABLE_SCHEMAS["master_catalog"], "The catalog sheet")
    columns = ("reason", "service", "status", "active")
    normalized_df = select_columns(
        catalog_df,
        "row_num",
        **{name: blank_to_null(f"string({name})") for name in columns},
    )
    return deduplicate_keep_first(normalized_df, "row_num")


def build_service_lookup(catalog_df: DataFrame) -> DataFrame:
    """Build the lookup from appointment reason to service."""
    entries_df = select_columns(
        deduplicate_catalog(catalog_df),
        "row_num",
        lookup_key="reason",
        lookup_value="service",
    )
    return _deduplicate_lookup(entries_df)


def build_done_lookup(
    spark: SparkSession, catalog_df: DataFrame | None = None
) -> DataFrame:
    """Build the lookup from status to integer ``done`` value. Catalog entries override defaults."""
    schema = {"row_num": "bigint", "lookup_key": "string", "lookup_value": "int"}
    entries_df = create_literal_df(
        spark, schema, [(None, *entry) for entry in DEFAULT_DONE_BY_STATUS.items()]
    )
    if catalog_df is not None:
        done_expr = f"coalesce({read_integer('active')}, 0)"
        overrides_df = select_columns(
            deduplicate_catalog(catalog_df),
            "row_num",
            lookup_key="status",
            lookup_value=done_expr,
        )
        entries_df = entries_df.union(overrides_df)
    return _deduplicate_lookup(entries_df)


def build_insurer_lookup(insurers_df: DataFrame) -> DataFrame:
    """Build the lookup from payer name to payer code."""
    require_columns(insurers_df, TABLE_SCHEMAS["insurers"], "The insurer sheet")
    code_expr = plain_id("string(insurance_id)")
    return _deduplicate_lookup(
        select_columns(
            insurers_df, "row_num", lookup_key="case_name", lookup_value=code_expr
        )
    )


def get_patient_entries(patients_df: DataFrame) -> DataFrame:
    """Return the patient number and insurer for every patient sheet row, including duplicates."""
    require_columns(patients_df, TABLE_SCHEMAS["patients"], "The patient sheet")
    return select_columns(
        patients_df,
        "row_num",
        lookup_key=patient_number(plain_id("string(patient_id)")),
        lookup_value=blank_to_null("primary_insurer"),
    )


def build_patient_lookup(patients_df: DataFrame) -> DataFrame:
    """Build the lookup from patient number to primary insurer."""
    return _deduplicate_lookup(get_patient_entries(patients_df))


def _deduplicate_lookup(entries_df: DataFrame) -> DataFrame:
    valid_df = filter_nonempty_keys(entries_df, "lookup_key")
    return get_latest_per_key(valid_df, ["lookup_key"], ["row_num"]).drop("row_num")


@dataclass(frozen=True)
class Lookups:
    """The four lookup tables required by a sync."""

    service: DataFrame
    done: DataFrame
    insurer: DataFrame
    patient: DataFrame

    @classmethod
    def from_sheets(
        cls, catalog_df: DataFrame, patients_df: DataFrame, insurers_df: DataFrame
    ) -> "Lookups":
        """Build the lookups, raising ``KeyError`` if a sheet is missing a required column."""
        return cls(
            service=build_service_lookup(catalog_df),
            done=build_done_lookup(catalog_df.sparkSession, catalog_df),
            insurer=build_insurer_lookup(insurers_df),
            patient=build_patient_lookup(patients_df),
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Lookups":
        """Build the lookups from the sheets in ``data_dir``."""
        table_names = ("master_catalog", "patients", "insurers")
        return cls.from_sheets(
            *(read_table(spark, data_dir, name) for name in table_names)
        )

    def saved(self, workspace: Workspace) -> "Lookups":
        """Return the lookups materialized in the workspace for reuse across syncs."""
        return Lookups(
            *(workspace.save(getattr(self, field.name)).rows for field in fields(self))
        )

    def as_table(self) -> DataFrame:
        """Union all lookups into one table, with a ``lookup`` name column and string values."""
        lookup_dfs = (
            with_column_exprs(
                getattr(self, field.name), lookup=literal(field.name)
            ).selectExpr("lookup", "lookup_key", "string(lookup_value) AS lookup_value")
            for field in fields(self)
        )
        return reduce(DataFrame.union, lookup_dfs)
