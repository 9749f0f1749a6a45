"""Patient-level reports: care episodes, retention, recall, shared coverage and rebookings.

Walk-ins share one patient id, so that key can be heavily skewed. Appointments are reduced to
distinct days or months before they are sorted per patient.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from slotsync.functions.cells import patient_number, plain_id
from slotsync.functions.sql import literal
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.graph import (
    find_terminal_nodes,
    connected_components,
    build_edges_by_shared_value,
)
from slotsync.operators.intervals import forward_asof_join
from slotsync.operators.joins import attach, look_up
from slotsync.reports import terms
from slotsync.schema import KEY
from slotsync.workspace import Workspace


def visits(appointments_df: DataFrame) -> DataFrame:
    """Return completed appointments with a patient id and start time, adding the start ``day``."""
    completed_df = appointments_df.filter(
        f"{terms.IS_COMPLETED} AND {terms.HAS_START} AND {terms.HAS_PATIENT}"
    )
    return with_column_exprs(completed_df, day="cast(start_date AS date)")


def build_care_episodes(
    appointments_df: DataFrame, max_gap_days: int = 60
) -> DataFrame:
    """Sessionize each patient's visits into episodes, splitting on gaps over ``max_gap_days``."""
    visits_df = visits(appointments_df)
    patient_window = "OVER (PARTITION BY patient_id ORDER BY day)"
    visit_days_df = with_column_exprs(
        select_columns(visits_df, "patient_id", "day").distinct(),
        after_break=f"date_diff(day, lag(day) {patient_window}) > {max_gap_days}",
    )
    episode_days_df = select_columns(
        visit_days_df,
        "patient_id",
        "day",
        episode_num=f"int(count_if(after_break) {patient_window}) + 1",
    )
    return aggregate(
        attach(visits_df, episode_days_df, ["patient_id", "day"], "inner"),
        ["patient_id", "episode_num"],
        first_start="min(start_date)",
        last_start="max(start_date)",
        visits="count(1)",
        providers="count(DISTINCT nullif(provider, ''))",
        hours=terms.TOTAL_HOURS,
    )


def compute_cohort_retention(appointments_df: DataFrame) -> DataFrame:
    """Compute monthly patient retention, with cohorts defined by the month of first visit."""
    visit_months_df = select_columns(
        visits(appointments_df), "patient_id", month="trunc(day, 'month')"
    ).distinct()
    cohorts_df = with_column_exprs(
        visit_months_df, cohort_month="min(month) OVER (PARTITION BY patient_id)"
    )
    active_counts_df = aggregate(
        with_column_exprs(
            cohorts_df, months_since="int(months_between(month, cohort_month))"
        ),
        ["cohort_month", "months_since"],
        active_patients="count(1)",
    )
    # Every patient is active in their first month, so the maximum count is the cohort size.
    cohort_counts_df = with_column_exprs(
        active_counts_df,
        cohort_size="max(active_patients) OVER (PARTITION BY cohort_month)",
    )
    return with_column_exprs(
        cohort_counts_df, retention="active_patients / cohort_size"
    )


def find_patients_due_for_recall(
    appointments_df: DataFrame,
    patient_insurers_df: DataFrame,
    as_of: datetime,
    recall_days: int = 90,
) -> DataFrame:
    """Find patients with no upcoming booking, last seen over ``recall_days`` before ``as_of``."""
    as_of_literal = literal(as_of)
    is_past_visit = f"{terms.IS_COMPLETED} AND start_date < {as_of_literal}"
    is_upcoming = f"{terms.OCCUPIES_SLOT} AND start_date >= {as_of_literal}"
    relevant_df = appointments_df.filter(
        f"{terms.HAS_PATIENT} AND ({is_past_visit} OR {is_upcoming})"
    )
    # Upcoming bookings sort after all visits, so the latest row is a visit only if there are none.
    latest_df = aggregate(
        relevant_df, ["patient_id"], last=f"max(struct(start_date, {KEY}, provider))"
    )
    overdue_df = select_columns(
        latest_df,
        "patient_id",
        last_start="last.start_date",
        last_provider="last.provider",
        days_since=f"date_diff({literal(as_of.date())}, cast(last.start_date AS date))",
    ).filter(f"days_since > {recall_days}")
    join_key = patient_number(plain_id("patient_id"))
    return look_up(overdue_df, patient_insurers_df, join_key, "current_insurer")


def group_by_shared_coverage(
    appointments_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Assign each patient to a connected component of patients linked by shared cases."""
    patient_cases_df = select_columns(
        appointments_df.filter(terms.HAS_PATIENT),
        "patient_id",
        case_id="nullif(patient_case_id, '')",
    )
    patient_cases_df = workspace.save(patient_cases_df.distinct()).rows
    components_df = connected_components(
        build_edges_by_shared_value(patient_cases_df, "patient_id", "case_id"),
        workspace,
    )
    components_df = components_df.withColumnRenamed("node", "patient_id")

    def add_group_id(patients_df: DataFrame) -> DataFrame:
        joined_df = attach(patients_df, components_df, ["patient_id"])
        return with_column_exprs(joined_df, group_id="coalesce(root, patient_id)").drop(
            "root"
        )

    group_sizes_df = aggregate(
        add_group_id(patient_cases_df),
        ["group_id"],
        group_patients="count(DISTINCT patient_id)",
        group_cases="count(DISTINCT case_id)",
    )
    return attach(
        add_group_id(select_columns(patient_cases_df, "patient_id").distinct()),
        group_sizes_df,
        ["group_id"],
    )


def rebookings(
    appointments_df: DataFrame, workspace: Workspace, within_days: int = 14
) -> DataFrame:
    """Return the next and final rebooking for each cancelled or no-show appointment.

    A rebooking is the first appointment for the same patient and reason created after the missed
    one was both created and last modified, and within ``within_days`` of that modification.
    """
    join_keys = ["patient_id", "appointment_reason"]
    missed_df = appointments_df.filter(terms.WAS_MISSED)
    has_required_fields = (
        f"{terms.HAS_PATIENT} AND appointment_reason <> '' AND created_date IS NOT NULL"
    )
    probe_df = select_columns(
        missed_df.filter(f"{has_required_fields} AND last_modified_date IS NOT NULL"),
        KEY,
        *join_keys,
        after="greatest(created_date, last_modified_date)",
        deadline=f"last_modified_date + INTERVAL '{within_days}' DAY",
    )
    candidates_df = select_columns(
        appointments_df.filter(has_required_fields),
        *join_keys,
        "created_date",
        KEY,
        "confirmation_status",
    )
    matched_df = forward_asof_join(
        probe_df,
        candidates_df,
        join_keys,
        "after",
        "created_date",
        timedelta(days=within_days),
        into="next",
    )
    edges_df = select_columns(
        matched_df.filter("next.created_date <= deadline"),
        node=KEY,
        successor=f"next.{KEY}",
        status="next.confirmation_status",
    )
    edges_df = workspace.save(edges_df).rows
    chains_df = find_terminal_nodes(edges_df, workspace).join(
        select_columns(edges_df, "node", "successor"), "node"
    )
    return select_columns(
        missed_df.join(chains_df.withColumnRenamed("node", KEY), KEY, "left"),
        KEY,
        next_id="successor",
        final_id=f"coalesce(last, {KEY})",
        final_status="if(last IS NULL, confirmation_status, status)",
        hops="int(coalesce(hops, 0))",
    )
