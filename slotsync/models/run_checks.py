"""Anomaly detection that compares each snapshot with previous runs."""

from pyspark.sql import DataFrame

from slotsync.functions.cells import plain_id, read_date
from slotsync.history.sightings import COMPLETE
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.filters import filter_nonempty_keys
from slotsync.operators.joins import attach, broadcast_if_small
from slotsync.plans.records import build_cleaning_expressions
from slotsync.reports import terms
from slotsync.schema import KEY
from slotsync.settings import SyncSettings
from slotsync.sources.slices import with_window
from slotsync.workspace import Workspace

ANOMALY_THRESHOLD = 3.5

# Value distribution metrics: the fraction of a run's rows that match each condition.
_SHARE_METRICS = {
    "missing_id_share": f"{KEY} IS NULL",
    "bad_start_share": "day IS NULL",
    "missing_status_share": "confirmation_status IS NULL",
    "cancelled_share": f"confirmation_status = '{terms.CANCELLED}'",
    "checked_out_share": f"confirmation_status = '{terms.CHECKED_OUT}'",
}
_COUNT_METRICS = ("fetched_rows", "slices")
_METRICS = (*_COUNT_METRICS, "vanished_share", *_SHARE_METRICS)


def score_runs(
    snapshots: DataFrame, runs: DataFrame, settings: SyncSettings, workspace: Workspace
) -> DataFrame:
    """Score each run's volume, churn and value distribution, flagging anomalies as ``abnormal``.

    Each metric gets a robust z-score based on its median and median absolute deviation (MAD)
    over all previous complete runs, so a run can be scored as soon as it has landed.
    ``score`` is the largest absolute z-score and ``reasons`` lists the metrics that exceed
    ``ANOMALY_THRESHOLD``. The score is null if there is no previous complete run. A run's own
    ``outcome`` does not affect its score.
    """
    profiles = workspace.save(profile_runs(snapshots, runs, settings, workspace)).rows
    metrics = profiles.unpivot(
        ["run_at", "is_full", "sample"], list(_METRICS), "metric", "value"
    )
    history_expr = """collect_list(if(is_full, value, NULL)) OVER (
        PARTITION BY metric ORDER BY run_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    with_baseline = with_column_exprs(
        with_column_exprs(metrics, earlier=history_expr), usual=_median("earlier")
    )

    # A short or stable history underestimates the spread, so floor it for drift and sampling noise.
    min_spread = """if(endswith(metric, '_share'),
        0.005 + 0.1 * usual + sqrt((usual + 1 / sample) / sample), 0.05 * usual)"""
    scaled_mad = f"1.4826 * {_median('transform(earlier, one -> abs(one - usual))')}"
    z_scores = with_column_exprs(
        with_baseline,
        distance=f"abs(value - usual) / greatest({scaled_mad}, {min_spread})",
    )
    run_scores = aggregate(
        with_column_exprs(
            z_scores, reason=f"if(distance > {ANOMALY_THRESHOLD}, metric, NULL)"
        ),
        ["run_at"],
        score="max(distance)",
        abnormal="count(reason) > 0",
        reasons="array_join(sort_array(collect_list(reason)), ',')",
    )
    return select_columns(profiles, "run_at", "outcome", *_METRICS).join(
        run_scores, "run_at"
    )


def profile_runs(
    snapshots: DataFrame, runs: DataFrame, settings: SyncSettings, workspace: Workspace
) -> DataFrame:
    """Return one row of metrics for each run that has a manifest or snapshot rows.

    ``vanished_share`` is the fraction of the previous complete run's appointments that are
    missing from this run, counting only those whose start date is in this run's window.
    """
    cleaned = select_columns(
        snapshots,
        "run_at",
        "slice_date",
        "fetch_seq",
        appt_id=plain_id(KEY),
        day=read_date("start_date"),
        **build_cleaning_expressions("confirmation_status"),
    )
    run_metrics = aggregate(
        cleaned,
        ["run_at"],
        fetched_rows="count(1)",
        slices="count(DISTINCT slice_date)",
        **{
            name: f"count_if({condition}) / count(1)"
            for name, condition in _SHARE_METRICS.items()
        },
    )
    profiles = with_column_exprs(
        run_metrics.join(runs, "run_at", "full_outer"),
        is_full=f"outcome <=> '{COMPLETE}' AND fetched_rows IS NOT NULL",
        sample="coalesce(fetched_rows, 1)",
        **{name: f"coalesce({name}, 0)" for name in _COUNT_METRICS},
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_run_expr = (
        f"max(if(is_full, run_at, NULL)) OVER (ORDER BY run_at {preceding_frame})"
    )
    profiles = workspace.save(
        with_window(
            with_column_exprs(profiles, previous_at=previous_run_expr), settings
        )
    ).rows

    keys_by_run = aggregate(
        filter_nonempty_keys(cleaned, KEY),
        [KEY, "run_at"],
        day="max_by(day, fetch_seq)",
    )
    last_seen_expr = f"""max(if(is_full, struct(run_at, day), NULL))
        OVER (PARTITION BY {KEY} ORDER BY run_at {preceding_frame})"""
    run_completeness = broadcast_if_small(select_columns(profiles, "run_at", "is_full"))
    with_last_seen = with_column_exprs(
        attach(keys_by_run, run_completeness, ["run_at"]), last=last_seen_expr
    )
    transitions = aggregate(with_last_seen, ["run_at", "day", "last"], ids="count(1)")
    expected_counts = aggregate(
        with_column_exprs(transitions, previous_at="run_at"),
        ["previous_at", "day"],
        expected="sum(ids)",
    )
    retained_counts = aggregate(
        with_column_exprs(transitions, previous_at="last.run_at", day="last.day"),
        ["run_at", "previous_at", "day"],
        found="sum(ids)",
    )
    in_window = profiles.join(expected_counts, "previous_at").filter(
        "day >= window_start AND day < window_end"
    )
    churn = aggregate(
        in_window.join(retained_counts, ["run_at", "previous_at", "day"], "left"),
        ["run_at"],
        vanished_share="1 - coalesce(sum(found), 0) / sum(expected)",
    )
    return profiles.join(churn, "run_at", "left")


def _median(array_expr: str) -> str:
    middle_values = (
        f"get(sort_array({array_expr}), int((size({array_expr}) - {n}) DIV 2))"
        for n in (0, 1)
    )
    return f"(({' + '.join(middle_values)}) / 2)"
