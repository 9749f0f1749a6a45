"""Row filters on keys and time ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotsync.functions.cells import may_be_in_date_range, read_time
from slotsync.functions.sql import prevent_inlining, quoted
from slotsync.operators.columns import with_column_exprs, require_columns
from slotsync.settings import Period, SyncSettings


def filter_nonempty_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose string key is neither null nor empty."""
    return df.filter(f"coalesce({quoted(key)}, '') <> ''")


def filter_by_period(
    df: DataFrame, time_col: str, period: Period, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose ``time_col`` falls within the period, parsing strings if needed.

    Returns an empty DataFrame if the column is missing.
    """
    dtype = dict(df.dtypes).get(time_col)
    if dtype is None:
        return df.limit(0)
    if dtype != "string":
        return df.filter(period.holds(quoted(time_col)))
    if not time_formats:
        df = df.filter(may_be_in_date_range(quoted(time_col), period.start, period.end))
    parsed = with_column_exprs(
        df, _time=prevent_inlining(read_time(quoted(time_col), time_formats))
    )
    return parsed.filter(period.holds("_time")).drop("_time")


def filter_recently_modified(
    df: DataFrame, settings: SyncSettings, time_col: str = "last_modified_date"
) -> DataFrame:
    """Keep rows modified within the lookback window. Raise ``KeyError`` if the column is missing."""
    require_columns(df, [time_col], "The table to filter by modification time")
    if not settings.recency:
        return df
    return filter_by_period(df, time_col, settings.recency, settings.time_formats)
