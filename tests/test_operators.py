"""Tests for column, filter, deduplication, row numbering, snapshot and merge operators."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from slotsync.functions.text import trimmed
from slotsync.operators import merge, snapshots
from slotsync.operators.columns import (
    transform_columns,
    cast_to_strings,
    align_to_schema,
    create_literal_df,
    cast_columns,
)
from slotsync.operators.dedup import deduplicate_keep_first, get_latest_per_key
from slotsync.operators.filters import (
    filter_recently_modified,
    filter_nonempty_keys,
    filter_by_period,
)
from slotsync.operators.numbering import add_row_numbers
from slotsync.settings import Period, SyncSettings
from tests.rows import at, make_df, values


def test_align_to_schema_matches_columns_by_name(spark):
    df = make_df(spark, "extra string, b string", [("x", "kept")])
    aligned_df = align_to_schema(df, {"a": "int", "b": "string"})
    assert aligned_df.dtypes == [("a", "int"), ("b", "string")]
    assert values(aligned_df) == [(None, "kept")]


def test_cast_columns_accepts_type_or_function(spark):
    schema = {
        "n": "string",
        "day": "string",
        "odd name.1": "double",
        "x": "double",
        "s": "string",
    }
    df = make_df(
        spark, schema, [("11.0", "3/5/2026", 1e7, float("nan"), "ab"), ("x", "x")]
    )
    conversions = {
        "n": "int",
        "day": "date",
        "odd name.1": "id",
        "x": "double",
        "s": F.reverse,
    }
    assert values(cast_columns(df, conversions | {"absent": "int"})) == [
        (None,) * 5,
        (11, date(2026, 3, 5), "10000000", None, "ba"),
    ]


def test_cast_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="'day'"):
        cast_columns(make_df(spark, "day date"), {"day": F.size})


def test_transform_columns_skips_missing_columns(spark):
    df = make_df(spark, "a string, b string", [(" x ", " y ")])
    assert values(transform_columns(df, ["a", "absent"], trimmed)) == [("x", " y ")]


def test_custom_timestamp_format_does_not_affect_dates(spark):
    df = make_df(
        spark,
        "t timestamp_ntz, d date, n int",
        [(at("2026-03-05 09:30"), date(2026, 3, 5))],
    )
    assert values(cast_to_strings(df, time_format="yyyy HH")) == [
        ("2026 09", "03/05/2026", "")
    ]


def test_create_literal_df(spark):
    schema = {"text": "string", "moment": "timestamp_ntz"}
    rows = [("it's {x}", at("2024-03-10 02:30"))]
    assert values(create_literal_df(spark, schema, rows)) == rows
    assert create_literal_df(spark, schema).isEmpty()


def test_filters_out_null_and_empty_keys(spark):
    assert values(
        filter_nonempty_keys(make_df(spark, "k string", [("a",), ("",), (None,)]), "k"),
        "k",
    ) == ["a"]


def test_period_filter_is_inclusive_and_drops_invalid_timestamps(spark):
    period = Period(at("2024-01-01"), at("2024-02-01"))
    starts = [
        "12/31/2023 23:59:59",
        "1/1/2024",
        "2024-02-01",
        "2024-02-01 00:00:01",
        "TBD",
        None,
    ]
    df = make_df(spark, "start string", [(start,) for start in starts])
    assert values(filter_by_period(df, "start", period), "start") == [
        "1/1/2024",
        "2024-02-01",
    ]
    assert filter_by_period(df, "absent", period).isEmpty()


def test_recency_filter_requires_modified_date_and_can_be_disabled(spark):
    df = make_df(
        spark, "last_modified_date timestamp_ntz", [(at("2020-01-01"),), (None,)]
    )
    assert filter_recently_modified(df, SyncSettings(at("2024-01-01"))).count() == 0
    assert (
        filter_recently_modified(
            df, SyncSettings(at("2024-01-01"), look_back_days=None)
        ).count()
        == 2
    )
    with pytest.raises(KeyError, match="last_modified_date"):
        filter_recently_modified(
            make_df(spark, "a int"), SyncSettings(at("2024-01-01"))
        )


def test_deduplicate_keeps_first_occurrence(spark):
    df = make_df(spark, "at int, a string", [(1, None), (2, "x"), (3, None), (4, "X")])
    assert values(deduplicate_keep_first(df, "at")) == [(1, None), (2, "x"), (4, "X")]


def test_latest_per_key_keeps_entire_row_and_sorts_nulls_first(spark):
    rows = [
        ("a", None, 9, "late"),
        ("a", 1, 1, "x"),
        ("a", 1, 2, None),
        (None, None, 0, "y"),
    ]
    df = make_df(spark, "k string, version int, seq int, v string", rows).repartition(3)
    latest_df = get_latest_per_key(df, ["k"], ["version", "seq"], copies="count(1)")
    assert values(latest_df) == [(None, None, 0, "y", 1), ("a", 1, 2, None, 3)]


@pytest.mark.parametrize("size", [0, 1, 2, 3000])
def test_row_numbers_are_consecutive_for_sparse_keys(spark, size):
    keys = random.Random(size).sample(
        [*range(-2000, 2000), *range(2**62, 2**62 + 500)], size
    )
    df = make_df(spark, "key bigint", [(key,) for key in keys]).repartition(5)
    numbered_df = add_row_numbers(df, "key", "number", start=2)
    assert values(numbered_df, "number", "key") == list(
        enumerate(sorted(keys), start=2)
    )


def test_join_latest_versions_matches_chained_key_operators(spark):
    rng = random.Random(1)
    keys = [None, *map(str, range(60))]
    incoming = make_df(
        spark, "k string, seq int", [(rng.choice(keys), seq) for seq in range(40)]
    )
    published = [
        (rng.choice(keys), seq, rng.choice([None, 0, 0, 1])) for seq in range(90)
    ]
    published = make_df(spark, "k string, row int, inside int", published)

    missing_df = snapshots.get_missing_keys(
        published.filter("inside = 1"), incoming, "k"
    )
    impacted_df = snapshots.filter_by_keys(
        published, snapshots.get_impacted_keys(incoming, missing_df, "k"), "k"
    )
    expected_df = get_latest_per_key(
        filter_nonempty_keys(incoming, "k"), ["k"], ["seq"]
    ).join(get_latest_per_key(impacted_df, ["k"], ["row"]), "k", "full_outer")
    joined_df = snapshots.join_latest_versions(
        incoming, published, "k", "seq", "row", "inside = 1"
    )
    assert values(joined_df, "k", "fresh.seq", "old.row") == values(
        expected_df, "k", "seq", "row"
    )
    assert values(joined_df.filter("vanished"), "k") == values(missing_df, "k") != []


def test_classify_upserts_handles_target_with_duplicates_or_no_key_column(spark):
    incoming_df = make_df(spark, "k string", [("1",), ("2",)])
    upserts_df = merge.classify_upserts(
        make_df(spark, "k string", [("1",), ("1",)]), incoming_df, "k"
    )
    assert values(upserts_df) == [("1", "updated"), ("2", "inserted")]
    inserts_df = merge.classify_upserts(
        make_df(spark, "other string"), incoming_df, "k"
    )
    assert values(inserts_df, "action") == ["inserted", "inserted"]


def test_changed_rows_returns_only_inserts_and_updates(spark):
    schema = "k int, text string, hours double, ignored string"
    target_df = make_df(
        spark, schema, [(1, None, 0.5, "a"), (2, "x", 0.5), (3, "x", 0.5), (4, "x")]
    )
    incoming_df = make_df(
        spark, schema, [(1, "", 0.5000001, "b"), (2, "X", 0.5), (3, "x"), (5,)]
    )
    changes_df = merge.changed_rows(target_df, incoming_df, "k", ["text", "hours"])
    assert values(changes_df, "k", "action") == [
        (2, "updated"),
        (3, "updated"),
        (5, "inserted"),
    ]


def test_patches_update_only_selected_columns(spark):
    target_df = make_df(
        spark, "k int, a string, b string, c string", [(1, "a", "b", "c"), (2, "a")]
    )
    patches_df = make_df(
        spark, "c string, b string, a string, k int, z int", [("C", "B", None, 1, 0)]
    )
    patched_df = merge.get_patched_rows(
        target_df, patches_df, "k", include=["a", "b", "z"], exclude=["b"]
    )
    assert values(patched_df) == [(1, None, "b", "c", "updated")]
    assert values(merge.get_patched_rows(target_df, patches_df, "k")) == [
        (1, None, "B", "C", "updated")
    ]
