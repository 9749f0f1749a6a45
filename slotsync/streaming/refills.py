"""Incrementally match cancellations to the bookings that refill their slots."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slotsync.functions.calendar import epoch_microseconds, seconds_between
from slotsync.functions.sql import literal
from slotsync.operators.columns import with_column_exprs, select_columns
from slotsync.operators.intervals import time_bin_index
from slotsync.operators.joins import attach, broadcast_if_small
from slotsync.reports import terms
from slotsync.schema import KEY
from slotsync.sinks.table import BatchId, Table
from slotsync.streaming.queries import StreamOptions, for_each_batch
from slotsync.workspace import Workspace

_SLOT_KEY = ("provider", "start_date")
_NUM_SALT_BUCKETS = 4


def track_refills(
    appointments: DataFrame,
    bookings: Table,
    refills: Table,
    options: StreamOptions,
    max_wait: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Start a query that pairs each cancellation with later bookings of the same slot.

    Pairs at most ``max_wait`` apart are appended to ``refills``. The query is stateless:
    ``bookings`` stores five columns per appointment, and each batch reads only the affected slots.
    Refills are written first to keep replays idempotent: until ``bookings`` is updated, a replay
    finds the same pairs and ``refills`` skips the already committed batch.
    """
    slot_events = select_columns(
        appointments.filter(f"provider <> '' AND {terms.HAS_START}"),
        KEY,
        *_SLOT_KEY,
        booked_at="created_date",
        cancelled_at=f"if(confirmation_status = '{terms.CANCELLED}', last_modified_date, NULL)",
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with Workspace(bookings.spark, "refills") as workspace:
            new_events, start_bounds = workspace.save(
                batch_df,
                first="string(min(start_date))",
                last="string(max(start_date))",
            )
            range_filter = f"start_date BETWEEN {literal(start_bounds['first'])} AND {literal(start_bounds['last'])}"
            affected_slots = broadcast_if_small(
                select_columns(new_events, *_SLOT_KEY).distinct()
            )
            existing_events = attach(
                bookings.read().filter(range_filter),
                affected_slots,
                _SLOT_KEY,
                "left_semi",
            )
            combined_events = with_column_exprs(new_events, is_new="true").unionByName(
                with_column_exprs(existing_events, is_new="false")
            )
            refills.append(_find_new_refill_pairs(combined_events, max_wait), batch_id)
            bookings.append(new_events.sortWithinPartitions("start_date"), batch_id)

    bookings.widen(dict(slot_events.dtypes))
    refills.widen(
        dict(
            _find_new_refill_pairs(
                with_column_exprs(bookings.read(), is_new="true"), max_wait
            ).dtypes
        )
    )
    return for_each_batch(slot_events, process_batch, options)


def _find_new_refill_pairs(slot_events: DataFrame, max_wait: timedelta) -> DataFrame:
    """Return the cancellation-refill pairs where at least one side has ``is_new`` set.

    Bookings are binned by booking time and salted to reduce skew. Cancellations, the smaller side
    of the join, are replicated to every salt bucket of the two bins that can contain their refills.
    """
    bin_width_micros = max_wait // timedelta(microseconds=1)
    bookings = select_columns(
        slot_events.filter("booked_at IS NOT NULL"),
        *_SLOT_KEY,
        "booked_at",
        "is_new",
        refill_id=KEY,
        period=time_bin_index(epoch_microseconds("booked_at"), bin_width_micros),
        salt=f"pmod(hash({KEY}), {_NUM_SALT_BUCKETS})",
    )
    cancellation_bin = time_bin_index(
        epoch_microseconds("cancelled_at"), bin_width_micros
    )
    cancellations = select_columns(
        slot_events.filter("cancelled_at IS NOT NULL"),
        *_SLOT_KEY,
        "cancelled_at",
        newly_cancelled="is_new",
        cancelled_id=KEY,
        period=f"explode(array({cancellation_bin}, {cancellation_bin} + 1))",
    )
    cancellations = with_column_exprs(
        cancellations, salt=f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1}))"
    )
    wait_seconds = seconds_between("cancelled_at", "booked_at")
    pairs = cancellations.join(bookings, [*_SLOT_KEY, "period", "salt"]).filter(
        f"""(is_new OR newly_cancelled) AND refill_id <> cancelled_id
        AND {wait_seconds} > 0 AND {wait_seconds} <= {max_wait.total_seconds()}"""
    )
    return select_columns(
        pairs,
        "cancelled_id",
        "refill_id",
        *_SLOT_KEY,
        wait_hours=f"{wait_seconds} / 3600",
    )
