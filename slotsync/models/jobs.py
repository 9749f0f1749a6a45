"""Job entry points that run the models on the tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from slotsync.history.sightings import COMPLETE
from slotsync.models.demand import forecast_weekly_demand
from slotsync.models.duplicates import (
    find_duplicate_registrations,
    find_returning_signups,
)
from slotsync.models.no_shows import predict_no_show_risk
from slotsync.models.run_checks import score_runs
from slotsync.models.segments import segment_patients
from slotsync.models.services import predict_services
from slotsync.models.visit_lengths import estimate_visit_lengths
from slotsync.operators.columns import select_columns
from slotsync.plans.lookups import build_patient_lookup
from slotsync.settings import EXTRACT_RUN_SETTINGS, SyncSettings
from slotsync.sources.tables import read_table
from slotsync.workspace import Workspace

DEFAULT_CUT_OFF = datetime(2024, 11, 1)
DEFAULT_FIRST_WEEK = date(2024, 11, 8)


def no_show_risk(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Predict appointment no-show risk so that reminders can be targeted."""
    target_df = read_table(spark, data_dir, "appt_target")
    return predict_no_show_risk(target_df, cut_off, Workspace(spark, "no-shows"))


def visit_length_estimate(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Estimate scheduled visit lengths to impute missing or invalid end times."""
    target_df = read_table(spark, data_dir, "appt_target")
    return estimate_visit_lengths(target_df, cut_off, Workspace(spark, "visit-lengths"))


def weekly_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = DEFAULT_FIRST_WEEK
) -> DataFrame:
    """Forecast each location's appointments for four business weeks."""
    return forecast_weekly_demand(
        read_table(spark, data_dir, "appt_target"), first_week
    )


def service_classifier(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Predict the service for appointments whose reason is misspelled or not in the catalog."""
    target_df = read_table(spark, data_dir, "appt_target")
    return predict_services(target_df, cut_off, Workspace(spark, "services"))


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients by how often they book, attend and miss appointments."""
    target_df = read_table(spark, data_dir, "appt_target")
    return segment_patients(target_df, Workspace(spark, "segments"))


def duplicate_patient_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who are registered under multiple patient ids."""
    target_df = read_table(spark, data_dir, "appt_target")
    insurers_df = build_patient_lookup(read_table(spark, data_dir, "patients"))
    return find_duplicate_registrations(
        target_df, insurers_df, Workspace(spark, "duplicates")
    )


def returning_patient_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the front-desk signups of people who already have a patient id."""
    signups_df = read_table(spark, data_dir, "patient_signups")
    target_df = read_table(spark, data_dir, "appt_target")
    insurers_df = build_patient_lookup(read_table(spark, data_dir, "patients"))
    return find_returning_signups(
        signups_df, target_df, insurers_df, Workspace(spark, "signups")
    )


def abnormal_run_detection(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Flag runs whose volume, churn or value distribution deviates from previous runs."""
    snapshots_df = read_table(spark, data_dir, "appt_snapshots")
    runs_df = read_table(spark, data_dir, "sync_runs")
    return score_runs(snapshots_df, runs_df, settings, Workspace(spark, "run-checks"))


def archived_run_check(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """Find archived runs in which the service silently returned incorrect data."""
    archive_df = read_table(spark, data_dir, "appt_archive")
    runs_df = select_columns(archive_df, "run_at", outcome=f"'{COMPLETE}'").distinct()
    return score_runs(
        archive_df, runs_df, settings, Workspace(spark, "archive-checks")
    ).drop("outcome")
