"""Forecast appointment demand per location for the coming business weeks."""

from datetime import date

from pyspark.sql import DataFrame

from slotsync.functions.sql import literal
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.reports import terms

# Exponential decay factor: the weight of each week relative to the following week.
DISCOUNT = 0.88
# Ridge penalty that shrinks the slope toward zero for locations with little history.
TREND_RIDGE = 10


def forecast_weekly_demand(
    records: DataFrame, first_week: date, num_weeks: int = 4
) -> DataFrame:
    """Return weekly ``forecast`` and ``actual`` counts for each location with prior appointments.

    A linear trend is fitted to the location's weekly counts before ``first_week`` by discounted
    least squares, so recent weeks carry the most weight. Weeks without appointments count as zero.
    """
    valid_df = records.filter(
        f"{terms.IS_NOT_DELETED} AND {terms.HAS_START} AND location_name <> ''"
    )
    week_expr = (
        f"int(floor(date_diff(cast(start_date AS date), {literal(first_week)}) / 7))"
    )
    weekly_counts_df = aggregate(
        with_column_exprs(valid_df, week=week_expr),
        ["location_name", "week"],
        booked="count(1)",
    )

    weight_expr = f"if(week < 0, pow({DISCOUNT}, -1 - week), 0)"
    actuals_sql = ", ".join(
        f"sum(if(week = {week_offset}, booked, 0))" for week_offset in range(num_weeks)
    )
    location_stats_df = aggregate(
        weekly_counts_df,
        ["location_name"],
        opened="min(week)",
        y=f"sum({weight_expr} * booked)",
        xy=f"sum({weight_expr} * week * booked)",
        actuals=f"array({actuals_sql})",
    ).filter("opened < 0")

    def sum_weighted_history(expr: str) -> str:
        return f"aggregate(sequence(opened, -1), 0D, (total, week) -> total + {weight_expr} * {expr})"

    weighted_sums_df = with_column_exprs(
        location_stats_df,
        w=sum_weighted_history("1"),
        x=sum_weighted_history("week"),
        xx=sum_weighted_history("week * week"),
    )
    trends_df = with_column_exprs(
        weighted_sums_df, slope=f"(xy - x * y / w) / (xx - x * x / w + {TREND_RIDGE})"
    )
    return select_columns(
        trends_df.selectExpr("*", "posexplode(actuals) AS (ahead, actual)"),
        "location_name",
        week_start=f"date_add({literal(first_week)}, 7 * ahead)",
        actual="actual",
        forecast="greatest(y / w + slope * (ahead - x / w), 0)",
    )
