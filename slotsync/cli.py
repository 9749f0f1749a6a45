"""Command-line interface to initialize, sync and export destinations, or run a built-in job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime

from pyspark.sql import SparkSession

from slotsync.catalog import get_all_jobs
from slotsync.operators.columns import require_columns
from slotsync.plans.lookups import Lookups
from slotsync.plans.sync import (
    Destinations,
    SyncOutcome,
    run_sync,
    run_sync_from_responses,
)
from slotsync.schema import KEY, MIRROR_SCHEMA, SHEET_HEADERS, TABLE_SCHEMAS
from slotsync.session import build_session
from slotsync.settings import EXTRACT_RUN_SETTINGS, SyncSettings
from slotsync.sinks.export import TextExport
from slotsync.sinks.plain_table import ExternalTable
from slotsync.sinks.retention import clean_up
from slotsync.sinks.table import Table
from slotsync.sources.responses import IncompleteFetchError
from slotsync.sources.sheets import read_sheet_with_row_numbers
from slotsync.sources.tables import read_table, stream_table, table_path
from slotsync.streaming.queries import StreamOptions
from slotsync.streaming.runs import IncrementalSync
from slotsync.workspace import Workspace

log = logging.getLogger(__name__)

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slotsync").setLevel(logging.INFO)
    try:
        options.action(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (
        IncompleteFetchError,
        FileExistsError,
        FileNotFoundError,
        KeyError,
        ValueError,
    ) as error:
        log.error("%s failed: %s", options.command, error)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job on a data directory."""
    job = get_all_jobs()[options.job]
    settings_param = inspect.signature(job).parameters.get("settings")
    if not settings_param and _get_settings_overrides(options):
        raise ValueError(f"{options.job} does not depend on the clock or the window")
    job_kwargs = (
        {
            "settings": replace(
                settings_param.default, **_get_settings_overrides(options)
            )
        }
        if settings_param
        else {}
    )
    result = job(spark, options.data_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _import_sheet(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a sheet downloaded as CSV into a data directory."""
    with Workspace(spark, "import") as workspace:
        sheet = read_sheet_with_row_numbers(
            workspace, options.csv, rename=SHEET_HEADERS[options.table]
        )
        required_columns = (
            [KEY] if options.table == "appt_mirror" else TABLE_SCHEMAS[options.table]
        )
        require_columns(sheet, required_columns, options.csv)
        sheet.write.parquet(table_path(options.data_dir, options.table))


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the mirror and the warehouse, empty or from existing Parquet files."""
    destinations = Destinations.at(spark, options.state)
    existing_schema = (
        dict(spark.read.parquet(options.mirror_files).dtypes)
        if options.mirror_files
        else {}
    )
    destinations.mirror.table.create(
        {**MIRROR_SCHEMA, **existing_schema}, options.mirror_files
    )
    destinations.warehouse.create(options.target_files)


def _sync(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one sync from the extract or raw API responses in a data directory."""
    settings = SyncSettings(**_get_settings_overrides(options))
    destinations = Destinations.at(spark, options.state)
    destinations.check()
    lookups = Lookups.read(spark, options.data_dir)
    with Workspace(spark, "sync") as workspace:
        if options.from_responses:
            responses = read_table(spark, options.data_dir, "api_responses")
            quarantine = Table(spark, f"{options.state}/quarantine")
            result = run_sync_from_responses(
                responses, lookups, destinations, quarantine, settings, workspace
            )
        else:
            extract = read_table(spark, options.data_dir, "appt_extract")
            result = run_sync(extract, lookups, destinations, settings, workspace)
    if result.outcome is SyncOutcome.EMPTY_EXTRACT:
        raise IncompleteFetchError("the extract has no appointments")
    log.info("Sync finished: %s", result.outcome.value)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally sync each new run listed in a data directory's manifests."""
    sync = IncrementalSync.over_folder(
        options.data_dir,
        Destinations.at(spark, options.state),
        replace(EXTRACT_RUN_SETTINGS, **_get_settings_overrides(options)),
        run_log=Table(spark, f"{options.state}/run_log"),
        feed=Table(spark, f"{options.state}/feed"),
    )
    stream_options = StreamOptions(f"{options.state}/checkpoint", options.interval)
    sync.start(
        stream_table(spark, options.data_dir, "sync_runs"), stream_options
    ).awaitTermination()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the mirror as CSV, preserving the sheet's row order and headers."""
    headers = {name: header for header, name in SHEET_HEADERS["appt_mirror"].items()}
    mirror = (
        Destinations.at(spark, options.state)
        .mirror.table.read()
        .withColumnsRenamed(headers)
    )
    export = TextExport(spark, options.to)
    if options.chunk_rows is None:
        export.write_ordered(mirror, "row_num", options.files)
    else:
        export.write_chunks(mirror, "row_num", options.chunk_rows)
    print(export.folder)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the warehouse as an external table in the session catalog."""
    target = Destinations.at(spark, options.state).warehouse.target
    external_table = ExternalTable(
        spark, options.table, f"{options.state}/published/{options.table}"
    )
    external_table.publish(target.read())
    for path in external_table.unused_paths():
        print(path)


def _clean_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the mirror and the warehouse, and list the directories that can now be deleted."""
    destinations = Destinations.at(spark, options.state)
    warehouse = destinations.warehouse
    if options.bucket_target:
        warehouse.target.bucket_by(KEY)
    for table in (warehouse.staging, warehouse.target, destinations.mirror.table):
        clean_up(table)
        for path in table.unused_paths():
            print(path)


def _get_settings_overrides(options: argparse.Namespace) -> dict[str, object]:
    field_names = {field.name for field in fields(SyncSettings)}
    return {name: value for name, value in vars(options).items() if name in field_names}


def _parse_days_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parse_weekday(name: str) -> int:
    return WEEKDAYS.index(name.lower())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slotsync", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made jobs.")

    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    state_parser = argparse.ArgumentParser(add_help=False)
    state_parser.add_argument(
        "--state", required=True, help="folder of the mirror and the warehouse"
    )
    window_parser = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS
    )
    window_parser.add_argument("--months-back", type=int)
    window_parser.add_argument("--months-forward", type=int)
    window_parser.add_argument("--slice-days", type=int)
    window_parser.add_argument(
        "--look-back-days", type=_parse_days_or_all, help="a number of days, or 'all'"
    )
    window_parser.add_argument("--allow-empty-extract", action="store_true")

    locale_parser = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS
    )
    locale_parser.add_argument(
        "--time-format",
        dest="time_formats",
        action="append",
        help="a further spelling of times, such as 'd/M/yyyy H:mm'; may be repeated",
    )
    locale_parser.add_argument(
        "--week-start-day",
        type=_parse_weekday,
        help="such as monday; by default friday",
    )

    def add_command(name: str, action: Command, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run, data_parser, window_parser)
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    run_parser.add_argument(
        "--clock", type=datetime.fromisoformat, default=argparse.SUPPRESS
    )
    run_parser.add_argument(
        "--output", help="new folder for the result; without it a preview is shown"
    )

    import_parser = add_command("import-sheet", _import_sheet, data_parser)
    import_parser.add_argument("table", choices=SHEET_HEADERS)
    import_parser.add_argument(
        "csv", help="a file, or a folder of files whose names sort in row order"
    )

    init_parser = add_command("init", _init, state_parser)
    init_parser.add_argument(
        "--mirror-files", help="Parquet files that hold the mirror so far"
    )
    init_parser.add_argument(
        "--target-files", help="Parquet files that hold the warehouse table so far"
    )

    sync_parser = add_command(
        "sync", _sync, data_parser, state_parser, window_parser, locale_parser
    )
    sync_parser.add_argument(
        "--clock", type=datetime.fromisoformat, required=True, help="fetch time"
    )
    sync_parser.add_argument(
        "--from-responses", action="store_true", help="start from raw XML answers"
    )

    follow_parser = add_command(
        "follow", _follow, data_parser, state_parser, window_parser, locale_parser
    )
    follow_parser.add_argument(
        "--interval", help="keep running and look this often, such as '6 hours'"
    )

    export_parser = add_command("export", _export, state_parser)
    export_parser.add_argument("--to", required=True, help="destination of the export")
    export_parser.add_argument(
        "--files", type=int, help="number of files; by default, by size"
    )
    export_parser.add_argument(
        "--chunk-rows", type=int, help="cut into pieces of this many rows"
    )

    publish_parser = add_command("publish", _publish, state_parser)
    publish_parser.add_argument(
        "--table", required=True, help="the name that other tools query"
    )

    cleanup_parser = add_command("clean-up", _clean_up, state_parser)
    cleanup_parser.add_argument(
        "--bucket-target",
        action="store_true",
        help="lay a large target out by appointment id",
    )
    return parser
