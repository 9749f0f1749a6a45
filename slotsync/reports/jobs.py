"""Report jobs that read the warehouse table from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from slotsync.plans.lookups import build_patient_lookup
from slotsync.reports import patients, schedules, volumes
from slotsync.settings import EXTRACT_RUN_SETTINGS, SyncSettings
from slotsync.sources.tables import read_table
from slotsync.workspace import Workspace


def weekly_provider_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's appointments, visits and hours per Friday-to-Thursday week."""
    return volumes.summarize_provider_weeks(read_table(spark, data_dir, "appt_target"))


def monthly_service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits and hours by month, location and service, with subtotals at each level."""
    return volumes.build_service_rollup(read_table(spark, data_dir, "appt_target"))


def weekly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each location's weekly appointments by status."""
    return volumes.build_status_crosstab(read_table(spark, data_dir, "appt_target"))


def payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payers by their share of each location's completed visits per month."""
    return volumes.compute_payer_shares(read_table(spark, data_dir, "appt_target"))


def booking_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and completed visits by booking week and lead time in weeks."""
    return volumes.compute_booking_lead_times(
        read_table(spark, data_dir, "appt_target")
    )


def no_show_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's rolling 28-day no-show rate."""
    return volumes.compute_no_show_rates(read_table(spark, data_dir, "appt_target"))


def provider_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of overlapping appointments for the same provider."""
    return schedules.find_double_bookings(read_table(spark, data_dir, "appt_target"))


def provider_day_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's daily utilization, counting overlapping time once."""
    return schedules.compute_daily_utilization(
        read_table(spark, data_dir, "appt_target")
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's completed visits into care episodes separated by long gaps."""
    return patients.build_care_episodes(read_table(spark, data_dir, "appt_target"))


def patient_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for each monthly cohort of new patients."""
    return patients.compute_cohort_retention(read_table(spark, data_dir, "appt_target"))


def patients_due_for_recall(
    spark: SparkSession, data_dir: str, settings: SyncSettings = EXTRACT_RUN_SETTINGS
) -> DataFrame:
    """List patients whose last visit was over 90 days ago and who have no upcoming booking."""
    target_df = read_table(spark, data_dir, "appt_target")
    patient_insurers_df = build_patient_lookup(read_table(spark, data_dir, "patients"))
    return patients.find_patients_due_for_recall(
        target_df, patient_insurers_df, settings.clock
    )


def coverage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients who are linked, directly or transitively, by shared insurance cases."""
    target_df = read_table(spark, data_dir, "appt_target")
    return patients.group_by_shared_coverage(target_df, Workspace(spark, "coverage"))


def rebooking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each cancelled or no-show appointment through its rebookings to a final status."""
    target_df = read_table(spark, data_dir, "appt_target")
    return patients.rebookings(target_df, Workspace(spark, "rebookings"))
