"""Tests that streaming results are independent of input order, batch size, restarts and crashes."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from slotsync.duckdb_sql import load_statement
from slotsync.settings import EXTRACT_RUN_SETTINGS
from slotsync.sinks.copies import copy_warehouse
from slotsync.sinks.table import Table
from slotsync.sinks.versions import VersionLog
from slotsync.sources.tables import stream_table
from slotsync.streaming import changes, ingest, jobs
from slotsync.streaming.queries import StreamOptions
from slotsync.streaming.refills import track_refills
from slotsync.streaming.runs import IncrementalSync
from tests import plain
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.rows import add_file, stored_rows, values


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: Table(spark, tmp_path / name)


@pytest.fixture
def crash_after(monkeypatch):
    """Return a function that injects a single crash right after N more writes are published."""
    original_publish = VersionLog.publish
    crash_schedule = []

    def publish_then_crash(version_log, manifest):
        original_publish(version_log, manifest)
        if crash_schedule and crash_schedule.pop():
            raise OSError("simulated crash")

    monkeypatch.setattr(VersionLog, "publish", publish_then_crash)
    return lambda num_writes: crash_schedule.extend([True] + [False] * (num_writes - 1))


@pytest.fixture
def feed_roughly(spark, messy_dir, tmp_path, crash_after):
    """Return a function that streams a table from the messy dataset with interruptions.

    Rows arrive in random order across four files. The query restarts from its checkpoint
    after a clean stop and again after a simulated crash.
    """

    def stream_with_restarts(table_name, start_query):
        rows = stored_rows(messy_dir, table_name)
        random.Random(6).shuffle(rows)
        input_dir = tmp_path / "inbox"
        options = StreamOptions(str(tmp_path / "checkpoint"))

        def add_and_process_files(*file_indexes):
            for file_index in file_indexes:
                add_file(input_dir, table_name, rows[file_index::4])
            start_query(
                stream_table(spark, str(input_dir), table_name, 1), options
            ).awaitTermination()

        add_and_process_files(0)
        crash_after(1)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            add_and_process_files(1)
        add_and_process_files(2, 3)

    return stream_with_restarts


def test_slot_refills_do_not_use_state_store(feed_roughly, table, messy_dir, tmp_path):
    tables = table("bookings"), table("out")
    feed_roughly("appt_target", lambda df, options: track_refills(df, *tables, options))
    assert not (tmp_path / "checkpoint" / "state").exists()
    assert not table("out").read().isEmpty()
    assert_matches_sql(
        table("out").read(), load_statement("stream_slot_refills"), messy_dir
    )


def test_warehouse_upsert_keeps_latest_version(feed_roughly, workspace, messy_dir):
    target = copy_warehouse(workspace, messy_dir).target
    feed_roughly(
        "appt_staging",
        lambda df, options: changes.upsert_latest_versions(df, target, options),
    )
    assert_matches_sql(
        target.read(), load_statement("stream_warehouse_merge"), messy_dir
    )


def test_weekly_totals_retract_superseded_versions(feed_roughly, table, messy_dir):
    tables = table("current"), table("ledger")
    feed_roughly(
        "appt_staging",
        lambda df, options: changes.track_weekly_totals(df, *tables, options),
    )
    totals_df = changes.read_weekly_totals(table("ledger").read())
    assert_matches_sql(totals_df, load_statement("stream_weekly_hours"), messy_dir)


def expected_landing(data_dir):
    bodies_by_slice = defaultdict(list)
    for response in stored_rows(data_dir, "api_responses"):
        bodies_by_slice[response["slice_date"]].append(response["body"])
    for slice_date, bodies in bodies_by_slice.items():
        ids = [record[0] for body in bodies for record in plain.parse_records(body)]
        distinct_ids = {plain.plain_id(appt_id) for appt_id in ids if appt_id}
        yield slice_date, len(bodies), sum(
            bool(plain.get_response_problem(body)) for body in bodies
        ), len(ids), len(distinct_ids)


def test_each_response_is_ingested_or_quarantined_exactly_once(
    feed_roughly, table, messy_dir
):
    tables = [table(name) for name in ("landing", "quarantine", "receipts")]
    feed_roughly(
        "api_responses",
        lambda df, options: ingest.ingest_responses(df, *tables, options),
    )
    summary_df = ingest.summarize_landing(*(sink.read() for sink in tables))
    assert_same_rows(summary_df.collect(), expected_landing(messy_dir))


def test_ingest_job_accounts_for_every_response(spark, sample_dir):
    assert_same_rows(
        jobs.stream_response_ingest(spark, sample_dir).collect(),
        expected_landing(sample_dir),
    )


def run_reference_syncs(data_dir):
    """Apply the batch sync SQL to each run in order and return the final rows and change feed."""

    def format_date_bounds(settings):
        periods = (settings.window, settings.recency)
        return [
            f"'{bound:%Y-%m-%d}'"
            for period in periods
            for bound in (period.start, period.end)
        ]

    def render_sql(statement_name, run_at):
        sql = load_statement(statement_name)
        for default_bound, run_bound in zip(
            format_date_bounds(EXTRACT_RUN_SETTINGS),
            format_date_bounds(replace(EXTRACT_RUN_SETTINGS, clock=run_at)),
        ):
            sql = sql.replace(f"TIMESTAMP {default_bound}", f"{run_bound}::TIMESTAMP")
        return sql

    change_feed, applied_runs = [], []
    with connect(data_dir) as conn:
        completed_runs_sql = """SELECT run_at FROM sync_runs
            WHERE outcome = 'complete' ORDER BY landed_at, run_at"""
        for (run_at,) in conn.sql(completed_runs_sql).fetchall():
            conn.execute(f"""CREATE OR REPLACE VIEW appt_extract AS
                SELECT DISTINCT * EXCLUDE (run_at, fetched_at)
                FROM appt_snapshots WHERE run_at = '{run_at}'""")
            if (
                applied_runs
                and run_at < applied_runs[-1]
                or not conn.sql(load_statement("standardize_extract")).fetchall()
            ):
                continue
            applied_runs.append(run_at)
            change_feed += [
                (run_at, *row)
                for row in conn.sql(render_sql("change_delta", run_at)).fetchall()
            ]
            state_table = f"after_{len(applied_runs)}"
            conn.execute(
                f"""CREATE TABLE {state_table} AS {render_sql("sync_run", run_at)};
                CREATE TABLE {state_table}_delta AS {render_sql("change_delta", run_at)};
                CREATE TABLE {state_table}_mirror AS
                    WITH old AS ({load_statement("mirror_typed_read")})
                    SELECT * FROM old ANTI JOIN {state_table}_delta USING (appt_id)
                    UNION ALL
                    SELECT coalesce(old.row_num, 0), delta.* EXCLUDE change_type
                    FROM {state_table}_delta AS delta LEFT JOIN old ON old.appt_id = delta.appt_id;
                CREATE OR REPLACE VIEW appt_mirror AS
                    SELECT row_num, COLUMNS(* EXCLUDE row_num)::VARCHAR FROM {state_table}_mirror;
                CREATE OR REPLACE VIEW appt_target AS
                    SELECT * EXCLUDE sink FROM {state_table} WHERE sink = 'target'"""
            )
        return conn.sql(f"SELECT * FROM {state_table}").fetchall(), change_feed
