"""Temporal joins and sweep-line aggregations. Time binning spreads a key's rows across tasks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from slotsync.functions.calendar import epoch_microseconds
from slotsync.functions.sql import literals, quoted, struct_of
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach

_MICROSECOND = timedelta(microseconds=1)
_MAX_BINS = 32


def time_bin_index(time_expr: str, bin_size: str | int) -> str:
    """Build an expression for a timestamp's bin index. Both arguments are in microseconds."""
    return f"(({time_expr} - pmod({time_expr}, {bin_size})) DIV {bin_size})"


def find_overlapping_pairs(
    intervals: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start_col: str,
    end_col: str,
    min_bin_size: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return each overlapping interval pair within a key once, as structs ``earlier`` and ``later``.

    Two intervals overlap when the later one starts inside the earlier one. Each interval is
    exploded into the bins it covers and joined only to intervals that start in those bins, which
    keeps the cost close to the output size. Long intervals use coarser bins so that none covers
    more than a few dozen, and start times are matched at every bin size in use.
    """
    row_struct = struct_of(name for name in intervals.columns if name not in keys)
    bounds = {
        "_from": epoch_microseconds(quoted(start_col)),
        "_to": epoch_microseconds(quoted(end_col)),
    }
    min_bin_micros = min_bin_size // _MICROSECOND
    level_expr = (
        f"greatest(ceil(log({_MAX_BINS}, (_to - _from) / {min_bin_micros})) - 1, 0)"
    )
    spans = select_columns(
        intervals.filter(f"{quoted(end_col)} > {quoted(start_col)}"),
        *keys,
        _row=row_struct,
        **bounds,
    )
    spans = with_column_exprs(
        spans, _size=f"{min_bin_micros} * bigint(pow({_MAX_BINS}, {level_expr}))"
    )

    bin_sizes = spans.selectExpr("collect_set(_size)").first()[0] or [min_bin_micros]
    bins_expr = f"sequence({time_bin_index('_from', '_size')}, {time_bin_index('(_to - 1)', '_size')})"
    covered_bins = select_columns(
        spans, *keys, "_size", earlier="_row", _cell=f"explode({bins_expr})"
    )
    start_bins = with_column_exprs(
        spans,
        _size=f"explode(cast(array({literals(sorted(bin_sizes))}) AS array<bigint>))",
    )
    start_bins = select_columns(
        start_bins, *keys, "_size", later="_row", _cell=time_bin_index("_from", "_size")
    )

    def build_sort_key(side: str) -> str:
        return f"struct({side}.{quoted(start_col)}, {side}.{quoted(id_col)})"

    candidates = covered_bins.join(start_bins, [*keys, "_size", "_cell"])
    overlaps = f"later.{quoted(start_col)} < earlier.{quoted(end_col)}"
    pairs = candidates.filter(
        f"{build_sort_key('earlier')} < {build_sort_key('later')} AND {overlaps}"
    )
    return select_columns(pairs, *keys, "earlier", "later")


def coverage(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute the number of ``intervals``, ``peak`` concurrency and three durations per key.

    ``summed`` is the total of all durations, ``covered`` counts overlapping time once, and
    ``span`` runs from the first start to the last end, all in microseconds. Starts and ends are
    pre-aggregated by timestamp, so the sweep for a key processes each distinct timestamp once.
    """
    start_event = f"struct({epoch_microseconds(quoted(start_col))} AS at, 1 AS step)"
    end_event = f"struct({epoch_microseconds(quoted(end_col))} AS at, -1 AS step)"
    events = intervals.selectExpr(
        *map(quoted, keys), f"inline(array({start_event}, {end_event}))"
    )
    deltas = aggregate(
        events, [*keys, "at"], step="sum(step)", opened="count_if(step > 0)"
    )
    window_spec = f"OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY at)"
    concurrency = with_column_exprs(
        deltas, open=f"sum(step) {window_spec}", length=f"lead(at) {window_spec} - at"
    )
    return aggregate(
        concurrency,
        keys,
        intervals="sum(opened)",
        summed="sum(double(length) * open)",
        covered="sum(if(open > 0, length, 0))",
        span="max(at) - min(at)",
        peak="max(open)",
    )


def forward_asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
    tolerance: timedelta,
    into: str,
) -> DataFrame:
    """Join each probe row to the next event with the same key, added as the struct ``into``.

    An event matches if it is strictly after the probe and within ``tolerance``. Ties go to the
    smallest event by the remaining columns. Both sides are deduplicated by key and timestamp, then
    partitioned by key and time bin of width ``tolerance``. Each probe checks its bin and the next.
    """
    tolerance_micros = tolerance // _MICROSECOND
    payload_cols = [
        event_time_col,
        *(name for name in events.columns if name not in (*keys, event_time_col)),
    ]
    with_epoch = with_column_exprs(
        probes, _at=epoch_microseconds(quoted(probe_time_col))
    )
    bin_expr = time_bin_index("_at", tolerance_micros)

    probe_times = (
        select_columns(with_epoch, *keys, "_at").filter("_at IS NOT NULL").distinct()
    )
    probe_times = with_column_exprs(
        probe_times, _cell=f"explode(array({bin_expr}, {bin_expr} + 1))"
    )
    candidates = with_column_exprs(
        events, _at=epoch_microseconds(quoted(event_time_col))
    ).filter("_at IS NOT NULL")
    candidates = aggregate(
        candidates, [*keys, "_at"], _event=f"min({struct_of(payload_cols)})"
    )
    timeline = with_column_exprs(candidates, _cell=bin_expr).unionByName(
        probe_times, allowMissingColumns=True
    )

    # Descending order allows a running window frame. Probes sort before events at the same time.
    next_event_expr = f"""last(_event, true) OVER (
        PARTITION BY {", ".join(map(quoted, keys))}, _cell ORDER BY _at DESC, _event IS NOT NULL
        ROWS UNBOUNDED PRECEDING)"""
    matches = with_column_exprs(timeline, _next=next_event_expr).filter(
        f"_event IS NULL AND {epoch_microseconds(f'_next.{quoted(event_time_col)}')} - _at <= {tolerance_micros}"
    )
    earliest_matches = aggregate(matches, [*keys, "_at"], **{into: "min(_next)"})
    return attach(with_epoch, earliest_matches, [*keys, "_at"]).drop("_at")
