"""CLI for running entry points, SQL queries, streaming services and table compaction."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from mastwatch.folders import Folder
from mastwatch.operators.quality import log_extent
from mastwatch.plans.catalog import entry_points
from mastwatch.schemas import MESSAGE, TABLES
from mastwatch.session import build_session
from mastwatch.settings import HELPDESK_TIMEOUT, ModelSettings
from mastwatch.sources import messages
from mastwatch.sources.endpoints import HttpService
from mastwatch.sources.exports import export_json
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming.services import SERVICES, LiveServices, wall_clock

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
_RESTART_DELAY_SECONDS = 30


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("mastwatch").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mastwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, in_place: bool
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--source", help="folder of <table>.parquet files, only ever read"
        )
        subparser.add_argument(
            "--warehouse", required=in_place, help="folder that jobs write to"
        )
        subparser.add_argument(
            "--partitions", help="tasks per shuffle, and state stores per stream"
        )
        if not in_place:
            subparser.add_argument(
                "--json", metavar="FOLDER", help="export the whole result there"
            )
        return subparser

    subparsers.add_parser("list", help=_list.__doc__).set_defaults(command=_list)
    run_parser = add_command("run", _run, in_place=False)
    run_parser.add_argument("name", choices=entry_points(), metavar="NAME")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="such as as_of=2025-06-03T22:30Z, policy.cooldown=30m or view.regions=North,South",
    )
    add_command("sql", _sql, in_place=False).add_argument("statement")
    live_parser = add_command("live", _live, in_place=True)
    source_group = live_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--inbox", help="folder that Parquet files of messages arrive in"
    )
    source_group.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    live_parser.add_argument("--only", nargs="+", choices=SERVICES, default=[])
    live_parser.add_argument(
        "--min-training-rows", type=int, default=ModelSettings.min_rows
    )
    add_command("compact", _compact, in_place=True).add_argument(
        "tables", nargs="+", choices=TABLES
    )
    publish_parser = add_command("publish", _publish, in_place=True)
    message_tables = [name for name, spec in TABLES.items() if spec.columns == MESSAGE]
    publish_parser.add_argument("table", choices=message_tables)
    publish_parser.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), required=True
    )
    return parser


def _list(options: argparse.Namespace) -> None:
    """List the entry points."""
    for name, entry_point in entry_points().items():
        print(f"{name:32}{inspect.getdoc(entry_point).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run an entry point and show or export its result."""
    entry_point = entry_points()[options.name]
    kwargs = parse_arguments(entry_point, options.set)
    warehouse = _open_warehouse(options)
    _output_result(entry_point(warehouse.spark, warehouse, **kwargs), options)


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over the warehouse's tables."""
    warehouse = _open_warehouse(options)
    warehouse.register_views()
    _output_result(warehouse.spark.sql(options.statement), options)


def _live(options: argparse.Namespace) -> None:
    """Run ingestion, scoring, rollups and alerting, and restart any of them that fails."""
    warehouse = _open_warehouse(options)
    spark = warehouse.spark

    def get_source_offsets() -> DataFrame:
        if options.inbox:
            return log_extent(messages.read_message_files(spark, options.inbox))
        query = services.queries.get("ingestion")
        progress = query and query.lastProgress
        return messages.get_topic_offsets(spark, progress.json if progress else None)

    if options.kafka:
        stream_df = messages.stream_topic(spark, *options.kafka)
    else:
        stream_df = messages.stream_message_files(spark, options.inbox)
    helpdesk = HttpService.from_conf(spark, "helpdesk", HELPDESK_TIMEOUT)
    settings = ModelSettings(min_rows=options.min_training_rows)
    services = LiveServices(
        stream_df,
        warehouse,
        wall_clock(),
        settings,
        desk=helpdesk,
        log_extent=get_source_offsets,
    )
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    with services:
        services.start(*options.only)
        while not stop_event.wait(_RESTART_DELAY_SECONDS):
            services.keep_running(*options.only)


def _publish(options: argparse.Namespace) -> None:
    """Publish all messages in a table to a Kafka topic."""
    messages.publish_to_topic(
        _open_warehouse(options).read(options.table), *options.kafka
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact tables into fewer, larger files. Stop any jobs writing to them first."""
    warehouse = _open_warehouse(options)
    for name in options.tables:
        warehouse[name].compact()


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    if not (options.source or options.warehouse):
        raise SystemExit("give --source, --warehouse or both")
    spark = build_session()
    if options.partitions:
        spark.conf.set("spark.sql.shuffle.partitions", options.partitions)
    return Warehouse(spark, options.warehouse, options.source)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.json:
        print(export_json(result, Folder(result.sparkSession, options.json)).path)
    else:
        result.show(truncate=False)


def parse_arguments(
    entry_point: Callable, assignments: Iterable[str]
) -> dict[str, Any]:
    """Parse ``name=value`` pairs into kwargs; ``name.field=value`` overrides one settings field."""
    parameters = inspect.signature(entry_point).parameters
    kwargs = {}
    for assignment in assignments:
        key, _, text = assignment.partition("=")
        name, _, field = key.partition(".")
        try:
            if field:
                settings = kwargs.get(name, parameters[name].default)
                value = _convert_argument(text, get_type_hints(type(settings))[field])
                kwargs[name] = replace(settings, **{field: value})
            else:
                kwargs[name] = _convert_argument(
                    text, get_type_hints(entry_point)[name]
                )
        except (KeyError, TypeError, ValueError) as error:
            raise SystemExit(
                f"{entry_point.__name__} cannot take {assignment!r}"
            ) from error
    return kwargs


def _convert_argument(text: str, kind: Any) -> Any:
    if NoneType in get_args(kind):
        return _convert_argument(text, get_args(kind)[0]) if text else None
    if get_origin(kind) is Sequence:
        return [_convert_argument(item, get_args(kind)[0]) for item in text.split(",")]
    if kind is timedelta:
        return timedelta(**{_UNITS[text[-1:]]: float(text[:-1])})
    return {datetime: datetime.fromisoformat, int: int, float: float, str: str}[kind](
        text
    )
