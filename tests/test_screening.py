"""Tests that a sync processes only the rows affected by a run. All test data is synthetic."""

from types import SimpleNamespace

import pytest

from slotsync.functions.cells import may_be_in_date_range, read_time
from slotsync.operators.bloom import BloomFilter
from slotsync.operators.columns import align_to_schema, with_column_exprs
from slotsync.plans.lookups import Lookups
from slotsync.plans.sync import Destinations, SyncOutcome, run_sync
from slotsync.schema import MIRROR_SCHEMA, RECORD_SCHEMA
from slotsync.settings import EXTRACT_RUN_SETTINGS
from slotsync.sinks import mirror, warehouse
from slotsync.sinks.table import Table
from slotsync.sources.tables import read_table
from slotsync.streaming import runs
from tests.rows import add_file, at, evaluate, make_df, values, write_tables

DAYS = [at(f"2024-12-{day}") for day in range(16, 20)]


@pytest.fixture
def first_arguments(monkeypatch):
    """Return a helper that spies on a function and records the first argument of each call."""

    def spy_on(target, name, stub=None):
        function = stub or getattr(target, name)
        captured_args = []

        def wrapper(first_arg, *args, **kwargs):
            captured_args.append(first_arg)
            return function(first_arg, *args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return captured_args

    return spy_on


def test_single_file_run_is_repartitioned_before_cleaning(
    spark, configure, first_arguments, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    run = {
        "run_at": at("2024-12-16"),
        "landed_at": at("2024-12-16"),
        "outcome": "complete",
    }
    data_dir = write_tables(tmp_path / "data", appt_snapshots=[run] * 1000)
    unchanged_result = SimpleNamespace(outcome=SyncOutcome.UNCHANGED)
    extracts = first_arguments(runs, "run_sync", lambda *_, **__: unchanged_result)
    run_log = Table(spark, tmp_path / "log").create(runs.RUN_LOG_SCHEMA)
    destinations = Destinations.at(spark, str(tmp_path))
    sync = runs.IncrementalSync.over_folder(
        data_dir, destinations, EXTRACT_RUN_SETTINGS, run_log
    )
    sync.apply(make_df(spark, "sync_runs", [run]))
    counts_df = (
        with_column_exprs(extracts[0], task="spark_partition_id()")
        .groupBy("task")
        .count()
    )
    partition_sizes = values(counts_df, "count")
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 250


@pytest.fixture
def apply_runs(spark, monkeypatch, tmp_path):
    """Return a helper that applies runs as one batch and collects ``inspect`` results per sync."""
    run_log = Table(spark, tmp_path / "log").create(runs.RUN_LOG_SCHEMA)
    destinations = Destinations.at(spark, str(tmp_path))
    sync = runs.IncrementalSync.over_folder(
        str(tmp_path), destinations, EXTRACT_RUN_SETTINGS, run_log
    )

    def apply_batch(days, inspect, outcome="complete"):
        results = []

        def fake_run_sync(extract_df, lookups, *_, **__):
            results.append(inspect(extract_df, lookups))
            return SimpleNamespace(outcome=SyncOutcome.UNCHANGED)

        monkeypatch.setattr(runs, "run_sync", fake_run_sync)
        sync.apply(make_df(spark, "sync_runs", [(day, day, outcome) for day in days]))
        return results

    return apply_batch


def test_run_bounds_are_pushed_down_to_parquet(apply_runs, configure, capsys, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    write_tables(tmp_path, appt_snapshots=[(1, DAYS[0]), (5, DAYS[1]), (9, DAYS[1])])

    def get_scan_plan(extract_df, _):
        extract_df.explain()
        return capsys.readouterr().out.partition("FileScan")[2]

    nonempty_run_scan, empty_run_scan = apply_runs(DAYS[1:3], get_scan_plan)
    assert (
        "GreaterThanOrEqual(fetch_seq,5),LessThanOrEqual(fetch_seq,9)"
        in nonempty_run_scan
    )
    assert not empty_run_scan


def test_run_includes_all_its_rows_regardless_of_fetch_seq(apply_runs, tmp_path):
    seqs_by_run = [[None, -1, 4, 4, 90], [2, 4, 7], [None], []]
    rows = [(seq, day) for day, seqs in zip(DAYS, seqs_by_run) for seq in seqs]
    write_tables(tmp_path, appt_snapshots=[*rows, (3, None)])
    assert (
        apply_runs(DAYS, lambda extract_df, _: values(extract_df, "fetch_seq"))
        == seqs_by_run
    )


def test_lookup_sheets_are_read_once_per_batch(apply_runs, first_arguments, tmp_path):
    def get_payer_codes(_, lookups):
        scans_sheet = any(
            "insurers.parquet" in path for path in lookups.insurer.inputFiles()
        )
        return values(lookups.insurer), scans_sheet

    read_calls = first_arguments(Lookups, "from_sheets")
    insurer_rows = [(2, "Acme", "1"), (3, "Acme", None), (4, None, "2")]
    write_tables(tmp_path, appt_snapshots=enumerate(DAYS), insurers=insurer_rows)
    assert apply_runs(DAYS[:2], get_payer_codes) == [([("Acme", None)], False)] * 2
    add_file(tmp_path, "insurers", [(5, "Acme", "3")])
    assert apply_runs(DAYS[:3], get_payer_codes) == [([("Acme", "3")], True)]
    assert apply_runs(DAYS[3:], get_payer_codes, outcome="failed") == []
    assert len(read_calls) == 2


def test_merge_compares_only_staged_appointments(spark, first_arguments, tmp_path):
    compared_dfs = first_arguments(warehouse, "changed_rows")
    dataset = warehouse.Warehouse(spark, str(tmp_path)).create()
    dataset.target.replace(
        align_to_schema(
            spark.range(5000).selectExpr("string(id) AS appt_id"), RECORD_SCHEMA
        )
    )
    staged_rows = [
        {"appt_id": "1"},
        {"appt_id": "2", "provider": "Dr. Who"},
        {"appt_id": "new"},
    ]
    dataset.staging.replace(make_df(spark, "appt_staging", staged_rows))
    counts = dataset.merge("load_seq")
    assert (counts["inserted"], counts["updated"]) == (1, 1)
    assert compared_dfs[0].count() < 50


def test_mirror_update_joins_only_affected_appointments(
    spark, first_arguments, tmp_path
):
    join_inputs = first_arguments(mirror, "attach")
    sheet = mirror.Mirror(spark, str(tmp_path))
    duplicates_df = spark.range(5000).selectExpr(
        "id AS row_num", "concat(id % 2500, '.0') AS appt_id"
    )
    sheet.table.replace(align_to_schema(duplicates_df, MIRROR_SCHEMA))
    records_df = make_df(spark, "appt_staging", [{"appt_id": "7"}, {"appt_id": "new"}])
    sheet.apply(records_df, "appt_id = 'new'", "load_seq")
    assert values(sheet.read().filter("appt_id IN ('7', 'new')"), "row_num") == [
        7,
        2507,
        5000,
    ]
    assert join_inputs[0].count() < 50


@pytest.fixture
def sync_odd_mirror(spark, workspace, tmp_path):
    """Return a helper that syncs a mirror with duplicate and null IDs and an unaffected last row."""
    in_window = {"start_date": "2024-12-17"}
    out_of_window = {"start_date": "2020-01-01"}
    incoming = {
        "confirmation_status": "Confirmed",
        "last_modified_date": "2024-12-15",
        **in_window,
    }
    data_dir = write_tables(
        tmp_path / "data",
        appt_extract=[
            {"appt_id": appt_id, **incoming} for appt_id in ("7", "7", None, "new")
        ],
        appt_mirror=[
            {"appt_id": "7.0", "stray": "call back", **out_of_window},
            {"appt_id": "gone", **in_window},
            {"appt_id": None, **in_window},
            {"appt_id": " 7 ", **in_window},
            {"appt_id": "gone", **out_of_window},
            {"row_num": 40, "appt_id": "old", **out_of_window},
        ],
    )
    destinations = Destinations.copy_of(workspace, data_dir)
    inputs = read_table(spark, data_dir, "appt_extract"), Lookups.read(spark, data_dir)

    def run(during_sync=lambda sheet: None):
        sheet = destinations.mirror
        run_sync(
            *inputs,
            destinations,
            EXTRACT_RUN_SETTINGS,
            workspace,
            lambda _: during_sync(sheet),
        )
        return sheet.read()

    return run


def test_publish_does_not_rescan_mirror_or_call_count(
    spark, sync_odd_mirror, first_arguments
):
    join_inputs = first_arguments(mirror, "attach")
    count_calls = first_arguments(type(spark.range(0)), "count")
    sync_odd_mirror()
    assert not [path for path in join_inputs[0].inputFiles() if "appt_mirror" in path]
    assert not count_calls


@pytest.mark.parametrize("large_extract", [False, True])
def test_sync_updates_all_duplicates_and_appends_after_unaffected_rows(
    sync_odd_mirror, first_arguments, monkeypatch, large_extract
):
    excerpt_calls = first_arguments(mirror.Mirror, "excerpt")
    if large_extract:
        monkeypatch.setattr("slotsync.plans.sync.BROADCAST_KEYS", 0)
    assert values(
        sync_odd_mirror(), "row_num", "appt_id", "confirmation_status", "stray"
    ) == [
        (2, "7", "Confirmed", "call back"),
        (3, "gone", "Deleted", None),
        (4, None, None, None),
        (5, "7", "Confirmed", None),
        (6, "gone", "Deleted", None),
        (40, "old", None, None),
        (41, "new", "Confirmed", None),
    ]
    assert len(excerpt_calls) == (0 if large_extract else 1)


def test_sync_uses_new_row_numbers_after_concurrent_compaction(
    sync_odd_mirror, workspace
):
    mirror_df = sync_odd_mirror(during_sync=lambda sheet: sheet.compact(workspace))
    assert values(mirror_df, "row_num", "appt_id", "confirmation_status") == [
        (2, "7", "Confirmed"),
        (3, "gone", "Deleted"),
        (4, "old", ""),
        (5, "new", "Confirmed"),
    ]


def test_lower_bound_hint_does_not_change_column_max(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(make_df(spark, "id bigint", [(-4,), (0,), (None,)]))
    assert [table.greatest("id", lower_bound) for lower_bound in (None, -4, 0)] == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_prefiltered_read_excludes_superseded_rows(spark, tmp_path, broadcast_bytes):
    table = Table(spark, tmp_path, broadcast_bytes=broadcast_bytes)
    table.replace(make_df(spark, "id int, note string", [(1, "b"), (2, "b"), (3, "z")]))
    table.upsert(make_df(spark, "id int, note string", [(1, "a"), (3, "b")]), "id")
    bloom_filter = BloomFilter.of(make_df(spark, "note string", [("b",)]), "note", 1)
    filtered_df = table.read(screen=lambda df: bloom_filter.screen(df, "note"))
    assert values(filtered_df) == [(2, "b"), (3, "b")]
    assert (table.greatest("id"), table.greatest("note")) == (3, "b")


def test_date_prefilter_rejects_out_of_range_months_before_parsing(spark):
    accepted = [
        "2024-11-16",
        " 2025-02-16T00:00Z",
        "\u00a012/1/2024 1:00:00 PM",
        "01/05/2025 9:30",
    ]
    rejected = [
        "2024-10-31",
        "3/1/2025",
        "10/11/2024 12:00:00",
        "12/01/2023",
        "TBD",
        "",
    ]
    predicate = may_be_in_date_range("cell", at("2024-11-16"), at("2025-02-16"))
    assert evaluate(spark, predicate, accepted + rejected) == [True] * len(accepted) + [
        False
    ] * len(rejected)


def test_sheet_timestamp_parsing_ignores_leading_whitespace(spark):
    days = [
        "03/05/2026",
        "02/29/2024",
        "02/29/2026",
        "13/01/2026",
        "01/01/0000",
        "01/01/0001",
    ]
    times = [
        "",
        " 00:00:00",
        " 12:30:15",
        " 24:00:00",
        " 09:60:00",
        "T09:30:00",
        " 09:30:0Z",
    ]
    texts = [day + time for day in days for time in times]
    parsed = evaluate(spark, read_time("cell"), texts)
    assert parsed == evaluate(spark, read_time("cell"), [f"\t{text}" for text in texts])
    assert parsed[2] == at("2026-03-05 12:30:15") and len(set(parsed) - {None}) == 6
