"""Helpers for starting streaming queries that write to stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotsync.functions.sql import quoted
from slotsync.operators.columns import with_column_exprs
from slotsync.sinks.table import BatchId, Table
from slotsync.workspace import is_local_mode

# State never expires here, so default to RocksDB to keep it on disk and checkpoint only changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: A directory on shared storage, unique to the query. Reuse it to resume.
        interval: Trigger interval, such as ``"6 hours"``. If unset, the query processes all
            available data and stops.
    """

    checkpoint: str
    interval: str | None = None


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, BatchId], object],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its replay-stable ID."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(batch_df, BatchId(query_id or options.checkpoint, batch_number))

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
    )
    with _stream_defaults(spark):
        return writer.start()


def with_group_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``group_key``, a null-safe JSON encoding of the ``key`` columns."""
    key_exprs = ", ".join(f"string({quoted(name)})" for name in key)
    return with_column_exprs(df, group_key=f"to_json(array({key_exprs}))")


def start_streaming_upsert(
    aggregated_df: DataFrame, table: Table, key: Sequence[str], options: StreamOptions
) -> StreamingQuery:
    """Start a query that upserts the changed groups of a streaming aggregation into ``table``.

    The table is keyed by ``group_key``.
    """
    keyed_df = with_group_key(aggregated_df, key)
    table.widen(dict(keyed_df.dtypes))
    return for_each_batch(
        keyed_df,
        lambda batch_df, _: table.upsert(batch_df, "group_key"),
        options,
        "update",
    )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a starting query inherits them."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local_mode(spark):
        # Each shuffle partition opens its own state stores, so avoid Spark's default of 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
        try:
            for name in unset_keys:
                spark.conf.set(name, defaults[name])
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
