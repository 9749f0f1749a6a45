"""Data quality checks on the source extract."""

from pyspark.sql import DataFrame

from slotsync.functions.cells import plain_id, read_time
from slotsync.functions.compare import concat_matching_names
from slotsync.functions.sql import literal, struct_of
from slotsync.functions.text import blank_to_null, has_content
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.dedup import get_latest_per_key
from slotsync.operators.filters import filter_nonempty_keys, filter_by_period
from slotsync.plans.reconcile import get_fetched_ids
from slotsync.plans.standardize import deduplicate_versions
from slotsync.schema import DELETED, KEY, SOURCE_FIELDS, TIME_COLUMNS, VERSION_ORDER
from slotsync.settings import SyncSettings


def count_time_warnings(extract: DataFrame) -> DataFrame:
    """Count affected rows and unparseable values (``unreadable``) per slice and ``warning``.

    A warning is either the name of a timestamp column that parses to null or ``negative_duration``.
    """
    parsed = with_column_exprs(
        extract, **{f"{name}_read": read_time(name) for name in TIME_COLUMNS}
    )
    checks = {
        name: (f"{name}_read IS NULL", has_content(name)) for name in TIME_COLUMNS
    }
    checks["negative_duration"] = ("end_date_read < start_date_read", "false")
    count_structs = ", ".join(
        f"struct('{warning}' AS warning, count_if({condition}) AS row_count,"
        f" count_if({condition} AND {is_unparseable}) AS unreadable)"
        for warning, (condition, is_unparseable) in checks.items()
    )
    slice_counts = aggregate(parsed, ["slice_date"], counts=f"array({count_structs})")
    return slice_counts.selectExpr("slice_date", "inline(counts)").filter(
        "row_count > 0"
    )


def find_conflicting_versions(extract: DataFrame) -> DataFrame:
    """Find appointments with multiple versions and flag whether the last one fetched is stale."""
    conflict_conditions = {
        name: f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(1))"
        for name in SOURCE_FIELDS
        if name != KEY
    }
    version_stats = aggregate(
        deduplicate_versions(extract),
        [KEY],
        versions="count(1)",
        kept_fetch_seq="max(fetch_seq)",
        newest_fetch_seq=f"max({struct_of([*VERSION_ORDER, 'fetch_seq'])}).fetch_seq",
        differing_fields=concat_matching_names(conflict_conditions),
    )
    return select_columns(
        version_stats.filter("versions > 1"),
        KEY,
        "versions",
        "kept_fetch_seq",
        "newest_fetch_seq",
        kept_is_stale="kept_fetch_seq <> newest_fetch_seq",
        differing_fields="differing_fields",
    )


def compute_deletion_rates(
    extract: DataFrame, mirror: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Compute the share of active appointments the extract would delete per location and slice."""
    parsed = select_columns(
        mirror,
        "row_num",
        appt_id=plain_id(KEY),
        location_name=blank_to_null("location_name"),
        start_date=read_time("start_date"),
        deleted=f"confirmation_status <=> '{DELETED}'",
    )
    latest = get_latest_per_key(filter_nonempty_keys(parsed, KEY), [KEY], ["row_num"])
    active = filter_by_period(
        latest.filter("NOT deleted"), "start_date", settings.window
    )
    day_offset = (
        f"date_diff(cast(start_date AS date), {literal(settings.window.start.date())})"
    )
    with_slice_date = with_column_exprs(
        active,
        slice_date=f"date_sub(cast(start_date AS date), {day_offset} % {settings.slice_days})",
    )
    return aggregate(
        with_slice_date.join(
            with_column_exprs(get_fetched_ids(extract), fetched="true"), KEY, "left"
        ),
        ["location_name", "slice_date"],
        live_ids="count(1)",
        vanished_ids="count_if(fetched IS NULL)",
        vanished_share="count_if(fetched IS NULL) / count(1)",
    )
