"""Data quality rules for published appointments."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from slotsync.operators.columns import aggregate, create_literal_df, with_column_exprs


class QualityRule(NamedTuple):
    """A rule's required columns and the SQL condition that identifies a violation."""

    needs: tuple[str, ...]
    broken: str


OUTPUT_RULES = {
    "done_binary": QualityRule(("done",), "done IS NULL OR done NOT IN (0, 1)"),
    "month_range": QualityRule(("month_num",), "month_num < 1 OR month_num > 12"),
    "time_negative": QualityRule(("time_hours",), "time_hours < 0"),
    "week_format": QualityRule(
        ("week_date",),
        r"week_date <> '' AND week_date NOT RLIKE r'\A\d\d/\d\d-\d\d/\d\d/\d\d\z'",
    ),
    "month_matches_start": QualityRule(
        ("month_num", "start_date"),
        "start_date IS NOT NULL AND NOT (month_num <=> month(start_date))",
    ),
}


def get_applicable_rules(columns: Collection[str]) -> dict[str, str]:
    """Return the violation condition for each rule whose required columns are all present."""
    return {
        name: rule.broken
        for name, rule in OUTPUT_RULES.items()
        if all(column in columns for column in rule.needs)
    }


def rule_violations(records_df: DataFrame, position_col: str) -> DataFrame:
    """Validate typed records in one pass; return each violated rule's count and first position."""
    first_position_col = f"first_{position_col}"
    rules = get_applicable_rules(records_df.columns)
    if not rules:
        schema = {
            "rule": "string",
            "violations": "bigint",
            first_position_col: dict(records_df.dtypes)[position_col],
        }
        return create_literal_df(records_df.sparkSession, schema)
    result_structs = ", ".join(
        f"struct('{name}' AS rule, count_if({name}) AS violations,"
        f" min({position_col}) FILTER (WHERE {name}) AS {first_position_col})"
        for name in rules
    )
    totals_df = aggregate(
        with_column_exprs(records_df, **rules), [], results=f"array({result_structs})"
    )
    return totals_df.selectExpr("inline(results)").filter("violations > 0")
