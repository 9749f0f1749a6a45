"""Distinct counts, quantiles and frequent values from mergeable sketches."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.functions.calendar import seconds_between
from slotsync.functions.cells import plain_id, read_time
from slotsync.functions.sql import prevent_inlining
from slotsync.functions.text import blank_to_null, trimmed
from slotsync.operators.bloom import BloomFilter
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.filters import filter_nonempty_keys, filter_by_period
from slotsync.reports import terms
from slotsync.schema import KEY
from slotsync.settings import Period

# A HyperLogLog sketch of 2^14 registers takes at most 16 kB; its standard error is below 1%.
HLL_PRECISION = 14
QUANTILE_ACCURACY = 1000


def estimate_distinct_patients(records: DataFrame) -> DataFrame:
    """Estimate distinct patients over a location and month cube; ``grain`` identifies the level.

    Sketches are built once at the finest grain and merged for the coarser grains.
    """
    dimensions = ["location_name", "month_date"]
    base_sketches = aggregate(
        records.filter(terms.HAS_PATIENT),
        dimensions,
        appointments="count(1)",
        patients=f"hll_sketch_agg(patient_id, {HLL_PRECISION})",
    )
    grain = "array('location_month', 'location', 'month', 'total')[int(grouping_id())]"
    cube = base_sketches.cube(*dimensions).agg(
        F.expr(f"{grain} AS grain"),
        F.expr("sum(appointments) AS appointments"),
        F.expr("hll_sketch_estimate(hll_union_agg(patients)) AS patients_estimate"),
    )
    return select_columns(
        cube, "grain", *dimensions, "appointments", "patients_estimate"
    )


def estimate_lead_time_quantiles(records: DataFrame) -> DataFrame:
    """Estimate quantiles of hours from booking to visit per service, within 0.1% rank error."""
    valid_records = records.filter(
        f"{terms.IS_NOT_DELETED} AND start_date >= created_date"
    )
    service_stats = aggregate(
        with_column_exprs(
            valid_records,
            lead=f"{seconds_between('created_date', 'start_date')} / 3600",
        ),
        ["service"],
        appointments="count(1)",
        hours=f"approx_percentile(lead, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    quantiles = {
        "p50_hours": "hours[0]",
        "p90_hours": "hours[1]",
        "p99_hours": "hours[2]",
    }
    return select_columns(service_stats, "service", "appointments", **quantiles)


def find_frequent_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find patients, cases, locations and payers that account for at least ``min_share`` of rows.

    Values below half that share are never reported. Each column uses one frequent-items sketch,
    sized to keep the count error below a quarter of the threshold.
    """
    key_exprs = {
        "patient_id": plain_id("patient_id"),
        "patient_case_id": plain_id("patient_case_id"),
        "location_name": blank_to_null(trimmed("location_name")),
        "patient_case_name": blank_to_null(trimmed("patient_case_name")),
    }
    top_k = ceil(2 / min_share) + 1
    max_items_tracked = ceil(15 / min_share)
    top_k_exprs = {
        name: f"approx_top_k({name}, {top_k}, {max_items_tracked})"
        for name in key_exprs
    }
    aggregated = aggregate(
        select_columns(records, **key_exprs), [], total="count(1)", **top_k_exprs
    )
    items = with_column_exprs(
        aggregated.unpivot("total", None, "column_name", "top"), top="explode(top)"
    )
    frequent_items = items.filter(
        f"top.item IS NOT NULL AND top.count >= total * {min_share * 0.75}"
    )
    return select_columns(
        frequent_items, "column_name", key_value="top.item", rows_estimate="top.count"
    )


def build_run_sketches(snapshots: DataFrame) -> DataFrame:
    """Return each run's ``fetched_rows`` and an HLL sketch of its ``ids``, small enough to store."""
    return aggregate(
        select_columns(snapshots, "run_at", appt_id=plain_id(KEY)),
        ["run_at"],
        fetched_rows="count(1)",
        ids=f"hll_sketch_agg({KEY}, {HLL_PRECISION})",
    )


def estimate_cumulative_id_counts(run_sketches: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct appointments using only one sketch row per run."""
    return select_columns(
        run_sketches,
        "run_at",
        "fetched_rows",
        ids_estimate="hll_sketch_estimate(ids)",
        ids_so_far_estimate="hll_sketch_estimate(hll_union_agg(ids) OVER (ORDER BY run_at))",
    )


def estimate_vanished_appointments(
    extract: DataFrame, mirror: DataFrame, window: Period
) -> DataFrame:
    """Find mirror appointments missing from the extract using a Bloom filter of the extract's IDs.

    Every reported appointment is missing; filter false positives hide about one in 250.
    """
    fetched_ids = filter_nonempty_keys(
        select_columns(extract, appt_id=plain_id(KEY)), KEY
    )
    bloom_filter = BloomFilter.of(fetched_ids, KEY, capacity=extract.count())
    mirror_records = select_columns(
        mirror, appt_id=plain_id(KEY), start=prevent_inlining(read_time("start_date"))
    )
    probed = bloom_filter.probe(
        filter_nonempty_keys(filter_by_period(mirror_records, "start", window), KEY),
        KEY,
        "fetched",
    )
    return aggregate(probed.filter("NOT fetched"), [KEY], first_start="min(start)")
