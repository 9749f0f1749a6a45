"""Apply out-of-order changes, keeping the latest version of each appointment."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.dedup import get_latest_per_key
from slotsync.operators.merge import filter_newer_rows
from slotsync.reports import terms
from slotsync.schema import KEY, RECORD_SCHEMA, VERSION_ORDER
from slotsync.sinks.table import BatchId, Table
from slotsync.streaming.queries import StreamOptions, for_each_batch, with_group_key
from slotsync.workspace import Workspace

_STREAM_VERSION_ORDER = (*VERSION_ORDER, "load_seq")
_LOCATION_WEEK_KEY = ("location_name", "week_date")

# Store hours as decimals so that a retraction exactly cancels the original contribution.
_LEDGER_SCHEMA = {
    "location_name": "string",
    "week_date": "string",
    "appointments": "bigint",
    "completed": "bigint",
    "hours": "decimal(38,18)",
    "group_key": "string",
}
_MEASURE_COLUMNS = ("appointments", "completed", "hours")


def upsert_latest_versions(
    changes: DataFrame, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Start a query that upserts each appointment's latest version into the warehouse table.

    Adds a ``load_seq`` column to the table. Rows with a null ``load_seq`` did not come from the
    stream and are overwritten by any streamed version.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        stored_versions = select_columns(
            target.read().filter("load_seq IS NOT NULL"), KEY, *_STREAM_VERSION_ORDER
        )
        target.upsert(
            _get_newer_versions(batch_df, stored_versions).drop("replaced"),
            KEY,
            batch_id,
        )

    target.widen({**RECORD_SCHEMA, "load_seq": "bigint"})
    return for_each_batch(
        select_columns(changes, *RECORD_SCHEMA, "load_seq"), upsert_batch, options
    )


def track_weekly_totals(
    changes: DataFrame, current_versions: Table, ledger: Table, options: StreamOptions
) -> StreamingQuery:
    """Start a query that incrementally updates the weekly totals per location in ``ledger``.

    A new version adds its own contribution and retracts that of the previous version, stored in
    ``current_versions``. The ledger has one row per location and week. It is written first to keep
    replays idempotent: until ``current_versions`` is updated, a replay selects the same versions
    and the ledger skips the already committed batch.
    """
    versions = select_columns(
        changes,
        KEY,
        *_STREAM_VERSION_ORDER,
        *_LOCATION_WEEK_KEY,
        "confirmation_status",
        "done",
        "time_hours",
    )

    def update_totals(batch_df: DataFrame, batch_id: BatchId) -> None:
        with Workspace(current_versions.spark, "totals") as workspace:
            newer_versions = workspace.save(
                _get_newer_versions(batch_df, current_versions.read())
            ).rows
            additions = select_columns(newer_versions, *versions.columns, sign="1")
            retractions = newer_versions.filter("replaced IS NOT NULL").selectExpr(
                "replaced.*", "-1 AS sign"
            )
            deltas = aggregate(
                additions.unionByName(retractions).filter(terms.IS_NOT_DELETED),
                _LOCATION_WEEK_KEY,
                appointments="sum(sign)",
                completed=f"sum(if({terms.IS_COMPLETED}, sign, 0))",
                hours=f"sum(try_cast(sign * time_hours AS {_LEDGER_SCHEMA['hours']}))",
            )
            ledger.upsert(
                _compute_updated_totals(deltas, ledger.read()), "group_key", batch_id
            )
            current_versions.upsert(newer_versions.drop("replaced"), KEY, batch_id)

    current_versions.widen(dict(versions.dtypes))
    ledger.widen(_LEDGER_SCHEMA)
    return for_each_batch(versions, update_totals, options)


def read_weekly_totals(ledger: DataFrame) -> DataFrame:
    """Return the totals for each location and week with at least one appointment."""
    return with_column_exprs(
        ledger.filter("appointments > 0"), hours="double(hours)"
    ).drop("group_key")


def _compute_updated_totals(deltas: DataFrame, ledger: DataFrame) -> DataFrame:
    keyed_deltas = with_group_key(deltas, _LOCATION_WEEK_KEY)
    combined_df = keyed_deltas.unionByName(
        ledger.join(keyed_deltas, "group_key", "left_semi")
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in _MEASURE_COLUMNS}
    return aggregate(combined_df, [*_LOCATION_WEEK_KEY, "group_key"], **sum_exprs)


def _get_newer_versions(batch_df: DataFrame, stored_versions: DataFrame) -> DataFrame:
    return filter_newer_rows(
        stored_versions,
        get_latest_per_key(batch_df, [KEY], _STREAM_VERSION_ORDER),
        KEY,
        _STREAM_VERSION_ORDER,
    )
