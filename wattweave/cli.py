"""Command-line interface: one subcommand per job, ``view`` for streaming views and ``query`` for analyses."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wattweave.functions.timestamps import to_utc
from wattweave.ingest.messages import METER_SENSOR, build_default_routes
from wattweave.ingest.tagged_points import wide_points
from wattweave.jobs import imports, maintenance
from wattweave.jobs.exports import export_lines, export_meter_range
from wattweave.jobs.full_run import run_all, upload_and_report
from wattweave.jobs.repair import repair_meter, repair_solar
from wattweave.jobs.replay import replay_log, retry_refused
from wattweave.jobs.report import PERIOD, ReportRequest, run_report
from wattweave.jobs.rollup import HourlyRollup
from wattweave.queries import (
    gaps,
    ingestion,
    learning,
    messages,
    quality,
    savings,
    storage,
    streams,
    usage,
)
from wattweave.session import build_session
from wattweave.settings import SOLAR_ROOM, LOCAL_TIME_ZONE
from wattweave.sources import files
from wattweave.sources.inputs import read_input
from wattweave.sources.line_protocol import BATCH_SIZE, BATCHES_PER_FILE
from wattweave.sources.store import Store
from wattweave.sources.tsv import write_tsv
from wattweave.streaming.collector import start_collector

Query = Callable[..., DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


QUERIES = _discover_queries(
    savings, ingestion, gaps, storage, messages, quality, usage, streams, learning
)
VIEWS = _discover_queries(streams)


def _moment(text: str) -> datetime:
    try:
        return to_utc(datetime.fromisoformat(text))
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a time like 2024-10-30T12:00:00Z"
        ) from None


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _open_existing_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    """Open the store or exit. A missing store reads as empty, which would hide a mistyped path from a scheduler."""
    if not files.list_names(spark, args.store):
        raise SystemExit(f"there is no store at {args.store}")
    return Store(spark, args.store)


_OPTIONS = {
    "messages": {"required": True, "help": "file or folder of broker messages"},
    "devices": {"required": True, "help": "the device registry"},
    "writes": {"required": True, "help": "file or folder of tagged points"},
    "readings": {
        "required": True,
        "help": "file or folder of meter writes, in which seq only rises",
    },
    "readouts": {"required": True, "help": "file or folder of raw register readouts"},
    "register-map": {"required": True, "help": "the scale and field of each register"},
    "extracts": {
        "required": True,
        "help": "table of the meter files that sites handed in",
    },
    "store": {"required": True, "help": "root folder of the meter and plug tables"},
    "progress": {
        "required": True,
        "help": "folder in which the stream notes how far it has come",
    },
    "output": {"required": True, "help": "folder to write to"},
    "dump": {"required": True, "help": "file or folder of line protocol"},
    "measurement": {"required": True, "help": "name of an uploaded measurement"},
    "after": {
        "type": _moment,
        "help": "start, as ISO time with an offset, not included",
    },
    "before": {
        "type": _moment,
        "help": "end, as ISO time with an offset, not included",
    },
    "days": {
        "type": _days,
        "help": f"days up to the run time; {PERIOD.days} unless --after or --before is given",
    },
    "keep-days": {
        "type": _days,
        "default": maintenance.RETENTION,
        "help": "days to keep in full (%(default)s)",
    },
    "sensor": {
        "default": METER_SENSOR,
        "help": "object in which meters put their values (%(default)s)",
    },
    "compact": {
        "action": "store_true",
        "help": "also merge small files and outdated rows",
    },
    "subscribe": {
        "action": "append",
        "metavar": "FILTER",
        "help": "take only these topics; may be repeated",
    },
    "run-time": {"type": _moment, "help": "ISO time with an offset; now by default"},
    "zone": {
        "default": LOCAL_TIME_ZONE,
        "help": "zone of device clocks and local days (%(default)s)",
    },
    "solar-room": {
        "default": SOLAR_ROOM,
        "help": "room of the plug that measures production (%(default)s)",
    },
    "interval": {"help": "keep running with a batch this often, such as '1 minute'"},
    "format": {
        "default": "parquet",
        "choices": ["parquet", "json"],
        "help": "format of the message files",
    },
    "batch-size": {
        "default": BATCH_SIZE,
        "type": int,
        "help": "lines per batch (%(default)s)",
    },
    "batches-per-file": {
        "default": BATCHES_PER_FILE,
        "type": int,
        "help": "1 for a file per batch (%(default)s)",
    },
    "gzip": {"action": "store_true", "help": "compress the files"},
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream broker messages into the store."""
    paths = (args.messages, args.devices, args.store, args.progress)
    routes = build_default_routes(args.sensor)
    start_collector(
        spark, *paths, args.zone, args.interval, args.format, routes, args.subscribe
    ).awaitTermination()


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay a full broker log and merge it into the store."""
    outcomes_df = replay_log(
        spark,
        args.messages,
        args.devices,
        args.store,
        args.zone,
        build_default_routes(args.sensor),
    )
    outcomes_df.groupBy("measurement", "outcome").count().show()


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest quarantined messages that now pass validation, such as those from a newly registered device."""
    store_root = _open_existing_store(spark, args).root
    print(
        retry_refused(
            spark,
            args.devices,
            store_root,
            args.zone,
            build_default_routes(args.sensor),
        ).count(),
        "released",
    )


def _upload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert points with arbitrary tags and fields."""
    imports.upload_points(read_input(spark, "point_writes", args.writes), args.store)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upload tagged points, then publish the savings report with the number of uploaded points per day."""
    uploads_df = read_input(spark, "point_writes", args.writes)
    print(
        upload_and_report(
            uploads_df, args.store, args.output, _build_report_request(args)
        ).path
    )


def _import_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a line-protocol dump from a time-series database."""
    imports.import_lines(spark, args.dump, args.store)


def _scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the uploaded points of a measurement as TSV, with all their tags and fields."""
    store = _open_existing_store(spark, args)
    measurement = {spec.name: spec for spec in store.measurements()}.get(
        args.measurement, args.measurement
    )
    write_tsv(
        wide_points(store.fields.writes(args.measurement), measurement), args.output
    )


def _import_registers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert raw register readouts into the meter table of a dedicated store."""
    readouts_df = read_input(spark, "register_readings", args.readouts)
    register_map_df = read_input(spark, "register_map", args.register_map)
    imports.import_registers(
        readouts_df, register_map_df, Store(spark, args.store).meter.path
    )


def _import_extracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse meter extract files and publish their points and rejected lines."""
    imports.import_extracts(
        read_input(spark, "extract_files", args.extracts), args.output
    )


def _rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the hourly rollup of a meter log."""
    rollup = HourlyRollup(spark, args.output)
    rollup.refresh(read_input(spark, "meter_readings", args.readings))
    if args.compact:
        rollup.compact()


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write estimates for the last day's missing meter minutes."""
    repair_meter(spark, _open_existing_store(spark, args).meter.path, args.run_time)


def _repair_solar(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write estimates for the last day's missing solar minutes."""
    repair_solar(
        spark,
        _open_existing_store(spark, args).plug.path,
        args.run_time,
        args.solar_room,
    )


def _retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete estimates superseded by late-arriving readings."""
    print(
        maintenance.retract_stale_estimates(
            spark, _open_existing_store(spark, args).meter.path
        ).count(),
        "retracted",
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the savings report, covering the last 30 days by default."""
    store = _open_existing_store(spark, args)
    request = replace(_build_report_request(args), source=args.store)
    meter_df, plug_df = (table.writes_since(request.start) for table in store.tables)
    print(run_report(meter_df, plug_df, args.output, request).path)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline: ingest, repair and report."""
    routes = build_default_routes(args.sensor)
    print(
        run_all(
            spark,
            args.messages,
            args.devices,
            args.output,
            _build_report_request(args),
            routes,
            args.subscribe,
        ).path
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a compacted copy of the store with one row per point, and print its root path."""
    print(
        maintenance.compact_store(_open_existing_store(spark, args), args.output).root
    )


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Downsample meter readings older than the retention period to one point per minute."""
    maintenance.downsample_expired_readings(
        spark,
        _open_existing_store(spark, args).meter.path,
        args.run_time,
        args.keep_days,
    )


def _export_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export all points as line protocol."""
    export_lines(
        _open_existing_store(spark, args).writes(),
        args.output,
        args.batch_size,
        args.batches_per_file,
        args.gzip,
    )


def _export_range(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a time range of meter points for spreadsheets."""
    writes_df = _open_existing_store(spark, args).meter.writes_since(args.after)
    export_meter_range(writes_df, args.output, args.after, args.before, args.zone)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query against a directory of input tables."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        write_tsv(result_df, args.output)
    else:
        result_df.show(truncate=False)


def _view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a streaming view from new files in a directory of input tables."""
    deployment = streams.Deployment(
        args.output, args.interval, args.sensor, args.compact
    )
    VIEWS[args.name](spark, args.data_dir, deployment).show(truncate=False)


def _build_report_request(args: argparse.Namespace) -> ReportRequest:
    period = args.days or (None if args.after or args.before else PERIOD)
    return ReportRequest(
        args.run_time, args.zone, args.solar_room, period, args.after, args.before
    )


_REPORT_OPTIONS = (
    "output",
    "run-time",
    "days",
    "after",
    "before",
    "zone",
    "solar-room",
)
_COMMANDS = {
    "ingest": (
        _ingest,
        (
            "messages",
            "devices",
            "store",
            "progress",
            "zone",
            "interval",
            "format",
            "sensor",
            "subscribe",
        ),
    ),
    "replay": (_replay, ("messages", "devices", "store", "zone", "sensor")),
    "retry": (_retry, ("devices", "store", "zone", "sensor")),
    "upload": (_upload, ("writes", "store")),
    "backfill": (_backfill, ("writes", "store", *_REPORT_OPTIONS)),
    "import-lines": (_import_lines, ("dump", "store")),
    "import-registers": (_import_registers, ("readouts", "register-map", "store")),
    "import-extracts": (_import_extracts, ("extracts", "output")),
    "rollup": (_rollup, ("readings", "output", "compact")),
    "repair": (_repair, ("store", "run-time")),
    "repair-solar": (_repair_solar, ("store", "run-time", "solar-room")),
    "retract": (_retract, ("store",)),
    "report": (_report, ("store", *_REPORT_OPTIONS)),
    "run": (_run, ("messages", "devices", *_REPORT_OPTIONS, "sensor", "subscribe")),
    "compact": (_compact, ("store", "output")),
    "expire": (_expire, ("store", "run-time", "keep-days")),
    "scan": (_scan, ("store", "measurement", "output")),
    "export-lines": (
        _export_lines,
        ("store", "output", "batch-size", "batches-per-file", "gzip"),
    ),
    "export-range": (_export_range, ("store", "output", "after", "before", "zone")),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line. The result's ``command`` is a handler that takes a session and the arguments."""
    parser = argparse.ArgumentParser(
        prog="wattweave", description="Energy telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, run_time=datetime.now(UTC))
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])

    def add_choice_parser(
        name: str, command: Callable, choices: Mapping[str, Query]
    ) -> argparse.ArgumentParser:
        choices_help = "\n".join(
            f"  {choice}\n      {function.__doc__}"
            for choice, function in choices.items()
        )
        choice_parser = subparsers.add_parser(
            name,
            help=command.__doc__,
            epilog=f"names:\n{choices_help}",
            formatter_class=argparse.RawTextHelpFormatter,
        )
        choice_parser.set_defaults(command=command)
        choice_parser.add_argument(
            "name", choices=choices, metavar="name", help="one of the names below"
        )
        choice_parser.add_argument(
            "data_dir", help="folder that holds the tables as <table>.parquet"
        )
        return choice_parser

    view_parser = add_choice_parser("view", _view, VIEWS)
    for option in ("output", "interval", "sensor"):
        view_parser.add_argument(f"--{option}", **_OPTIONS[option])
    view_parser.add_argument(
        "--compact",
        action="store_true",
        help="compact the view's tables instead; it may be running",
    )
    query_parser = add_choice_parser("query", _query, QUERIES)
    query_parser.add_argument(
        "--output",
        help="new folder for all rows as tab-separated text; else the first are shown",
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, configure logging and run the selected command."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.command(build_session(), args)
