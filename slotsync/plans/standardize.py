"""Clean, deduplicate and enrich raw extract rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from slotsync.functions.calendar import WEEK_START_DAY
from slotsync.operators.columns import (
    aggregate,
    break_codegen_stage,
    with_column_exprs,
    select_columns,
    require_columns,
)
from slotsync.operators.dedup import deduplicate_keep_first
from slotsync.operators.filters import filter_nonempty_keys
from slotsync.plans.enrich import with_calendar, with_completion, with_service
from slotsync.plans.lookups import Lookups
from slotsync.plans.quality import get_applicable_rules
from slotsync.plans.records import TEXT_NORMALIZERS, build_cleaning_expressions
from slotsync.schema import KEY, RECORD_SCHEMA, SOURCE_FIELDS, TIME_COLUMNS
from slotsync.settings import SyncSettings
from slotsync.workspace import Workspace, observe_metrics

log = logging.getLogger(__name__)

# The payer code is resolved only after missing values have been filled from the mirror.
STANDARD_COLUMNS = tuple(name for name in RECORD_SCHEMA if name != "case_name_id")


def clean_rows(
    extract_df: DataFrame, *passthrough_cols: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Return ``passthrough_cols`` and the cleaned source fields, dropping rows without an ID."""
    require_columns(extract_df, [*passthrough_cols, *SOURCE_FIELDS], "The extract")
    id_and_time_fields = (
        name for name in SOURCE_FIELDS if name not in TEXT_NORMALIZERS
    )
    id_and_time_exprs = build_cleaning_expressions(
        *id_and_time_fields, time_formats=time_formats
    )
    parsed_df = filter_nonempty_keys(
        select_columns(
            extract_df, *passthrough_cols, *TEXT_NORMALIZERS, **id_and_time_exprs
        ),
        KEY,
    )
    return break_codegen_stage(
        with_column_exprs(
            break_codegen_stage(parsed_df),
            **build_cleaning_expressions(*TEXT_NORMALIZERS),
        )
    )


def enrich_rows(
    cleaned_df: DataFrame, lookups: Lookups, first_day: int = WEEK_START_DAY
) -> DataFrame:
    """Add service, completion, hours and calendar columns to cleaned rows."""
    enriched_df = with_completion(
        with_service(cleaned_df, lookups.service), lookups.done
    )
    return with_calendar(enriched_df, first_day)


def deduplicate_versions(
    extract_df: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Clean the source fields and drop duplicate rows, keeping the earliest ``fetch_seq``."""
    return deduplicate_keep_first(
        clean_rows(extract_df, "fetch_seq", time_formats=time_formats), "fetch_seq"
    )


def standardize(
    extract_df: DataFrame, lookups: Lookups, settings: SyncSettings
) -> DataFrame:
    """Clean, deduplicate and enrich the extract, keeping all distinct versions of each ID."""
    return select_columns(
        _get_enriched_versions(extract_df, lookups, settings),
        "fetch_seq",
        *STANDARD_COLUMNS,
    )


def _get_enriched_versions(
    extract_df: DataFrame, lookups: Lookups, settings: SyncSettings
) -> DataFrame:
    versions_df = deduplicate_versions(extract_df, settings.time_formats)
    return enrich_rows(versions_df, lookups, settings.week_start_day)


@dataclass(frozen=True)
class ExtractQualityReport:
    """Data quality issues in a standardized extract. Affected rows are not dropped.

    Attributes:
        rows: Number of standardized rows.
        null_times: Number of missing or unparseable values per timestamp column.
        negative_durations: Number of rows that end before they start.
        unmapped_status_rows: Number of rows whose status is not in the catalog.
        unmapped_statuses: Each unmapped ``status`` with its ``row_count``. Only readable while
            the workspace exists.
        rule_violations: Number of failing rows per violated output rule.
    """

    rows: int
    null_times: dict[str, int]
    negative_durations: int
    unmapped_status_rows: int
    unmapped_statuses: DataFrame
    rule_violations: dict[str, int]

    def warnings(self) -> list[str]:
        """Return one warning message per issue found."""
        issue_counts = {
            **{
                f"have no readable {name}": count
                for name, count in self.null_times.items()
            },
            "end before they start": self.negative_durations,
            "have a status that the catalog lacks": self.unmapped_status_rows,
            **{
                f"break the rule {name}": count
                for name, count in self.rule_violations.items()
            },
        }
        return [
            f"{count} rows {issue}" for issue, count in issue_counts.items() if count
        ]


def standardize_and_validate(
    extract_df: DataFrame,
    lookups: Lookups,
    settings: SyncSettings,
    workspace: Workspace,
    reports_dir: str | None = None,
) -> tuple[DataFrame, ExtractQualityReport]:
    """Standardize and materialize the extract, logging quality issues counted in the same pass.

    Statuses missing from the catalog are written to a new Parquet table under ``reports_dir``
    (by default, in the workspace), and its path is logged.
    """
    rules = get_applicable_rules(STANDARD_COLUMNS)
    unmapped_status_expr = "if(status_known, NULL, confirmation_status)"
    enriched_df, metrics = workspace.save(
        _get_enriched_versions(extract_df, lookups, settings),
        negative_durations="count_if(end_date < start_date)",
        unmapped_rows=f"count({unmapped_status_expr})",
        **{name: f"count_if({name} IS NULL)" for name in TIME_COLUMNS},
        **{name: f"count_if({condition})" for name, condition in rules.items()},
    )
    unmapped_df = select_columns(enriched_df, status=unmapped_status_expr).filter(
        "status IS NOT NULL"
    )
    report = ExtractQualityReport(
        rows=metrics["rows"],
        null_times={name: metrics[name] for name in TIME_COLUMNS},
        negative_durations=metrics["negative_durations"],
        unmapped_status_rows=metrics["unmapped_rows"],
        unmapped_statuses=aggregate(unmapped_df, ["status"], row_count="count(1)"),
        rule_violations={name: metrics[name] for name in rules if metrics[name]},
    )
    for warning in report.warnings():
        log.warning("Extract: %s", warning)
    if report.unmapped_status_rows:
        path = f"{reports_dir or workspace.path('reports')}/unmapped_statuses-{uuid4().hex}"
        observed_df, observation = observe_metrics(report.unmapped_statuses)
        observed_df.write.parquet(path)
        status_count = observation.get["rows"]
        log.warning(
            "Extract: the catalog lacks %d statuses, listed in %s", status_count, path
        )
    return select_columns(enriched_df, "fetch_seq", *STANDARD_COLUMNS), report
