"""Streaming ingestion of API responses and fetched rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slotsync.functions.cells import plain_id
from slotsync.functions.sql import literal
from slotsync.operators.columns import aggregate, select_columns
from slotsync.plans.lookups import Lookups
from slotsync.plans.standardize import STANDARD_COLUMNS, clean_rows, enrich_rows
from slotsync.schema import KEY, RECORD_SCHEMA
from slotsync.sinks.table import BatchId, Table
from slotsync.sources.responses import (
    flatten_records,
    parse_responses,
    get_invalid_responses,
)
from slotsync.streaming.queries import StreamOptions, for_each_batch
from slotsync.workspace import Workspace

DELIVERY_SCHEMA = {
    "fetch_seq": "bigint",
    "run_at": "timestamp_ntz",
    **{name: RECORD_SCHEMA[name] for name in STANDARD_COLUMNS},
}


def ingest_responses(
    responses: DataFrame,
    landing: Table,
    quarantine: Table,
    response_counts: Table,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that flattens responses into ``landing`` and quarantines invalid ones intact.

    ``response_counts`` records the number of responses per batch and slice, so responses without
    records are also counted.
    """

    def build_outputs(parsed: DataFrame) -> list[tuple[Table, DataFrame]]:
        return [
            (landing, flatten_records(parsed)),
            (quarantine, get_invalid_responses(parsed)),
            (response_counts, aggregate(parsed, ["slice_date"], responses="count(1)")),
        ]

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with Workspace(landing.spark, "responses") as workspace:
            for table, output_df in build_outputs(workspace.save(batch_df).rows):
                table.append(output_df, batch_id)

    parsed = parse_responses(responses)
    for table, output_df in build_outputs(parsed):
        table.widen(dict(output_df.dtypes))
    return for_each_batch(parsed, write_batch, options)


def summarize_landing(
    landing: DataFrame, quarantine: DataFrame, response_counts: DataFrame
) -> DataFrame:
    """Count received and quarantined responses, ingested records and distinct IDs per slice."""
    record_counts = aggregate(
        landing,
        ["slice_date"],
        records="count(1)",
        distinct_ids=f"count(DISTINCT {plain_id(KEY)})",
    )
    counts = response_counts.unionByName(
        select_columns(quarantine, "slice_date", quarantined="1L"),
        allowMissingColumns=True,
    ).unionByName(record_counts, allowMissingColumns=True)
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in counts.columns[1:]}
    return aggregate(counts, ["slice_date"], **sum_exprs)


def ingest_deliveries(
    snapshots: DataFrame, lookups: Lookups, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Start a query that appends cleaned, enriched rows to ``target``, once per ``fetch_seq``.

    Rows are deduplicated against the target table, so no streaming state accumulates. Each batch
    reads only the stored ``fetch_seq`` values within its own range; a new range matches none.
    """

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        min_seq, max_seq = batch_df.selectExpr(
            "min(fetch_seq)", "max(fetch_seq)"
        ).first()
        existing_df = target.read().filter(
            f"fetch_seq BETWEEN {literal(min_seq)} AND {literal(max_seq)}"
        )
        # Duplicates match in every column, so each task can deduplicate locally before the shuffle.
        deduplicated_df = clean_rows(batch_df, "fetch_seq", "run_at").distinct()
        flagged_df = deduplicated_df.join(
            select_columns(existing_df, "fetch_seq", seen="true"), "fetch_seq", "left"
        )
        target.append(
            select_columns(
                enrich_rows(flagged_df.filter("seen IS NULL"), lookups),
                *DELIVERY_SCHEMA,
            ),
            batch_id,
        )

    target.widen(DELIVERY_SCHEMA)
    return for_each_batch(snapshots, write_batch, options)
