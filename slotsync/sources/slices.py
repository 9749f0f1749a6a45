"""Plan the date slices that each run requests from the scheduling service."""

from pyspark.sql import DataFrame

from slotsync.functions.cells import format_sheet_date
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.settings import SyncSettings


def with_window(runs: DataFrame, settings: SyncSettings) -> DataFrame:
    """Add ``window_start`` and ``window_end`` dates relative to each run's ``run_at``."""
    return with_column_exprs(
        runs,
        window_start=f"add_months(cast(run_at AS date), {-settings.months_back})",
        window_end=f"add_months(cast(run_at AS date), {settings.months_forward})",
    )


def plan_slices(runs: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return one row per run and ``slice_date``, with a label in the service's date format."""
    dates_expr = (
        f"sequence(window_start, window_end, INTERVAL '{settings.slice_days}' DAY)"
    )
    slices = with_column_exprs(
        with_window(runs, settings), slice_date=f"explode({dates_expr})"
    )
    labelled = with_column_exprs(slices, slice_label=format_sheet_date("slice_date"))
    return select_columns(
        labelled, "run_at", "slice_date", "slice_label", "window_start", "window_end"
    )


def count_fetched_per_slice(
    runs: DataFrame, snapshots: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return the ``fetched_rows`` count for each planned slice, deduplicated by ``fetch_seq``."""
    join_keys = ["run_at", "slice_date"]
    fetched_counts = aggregate(
        snapshots, join_keys, fetched_rows="count(DISTINCT fetch_seq)"
    )
    coverage = plan_slices(runs, settings).join(fetched_counts, join_keys, "left")
    return with_column_exprs(coverage, fetched_rows="coalesce(fetched_rows, 0)")
