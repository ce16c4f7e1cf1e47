"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import dataclasses
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Union, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripstrata.functions.geodesy import Area
from tripstrata.jobs import (
    chain,
    dashboard,
    erasure,
    history,
    increments,
    indexes,
    layers,
    predictions,
    quarantine,
    reports,
    serving,
    sharing,
    totals,
    trips,
)
from tripstrata.operators.dashboard import Selection
from tripstrata.plans.catalog import all_queries
from tripstrata.session import DELTA_SETTINGS, build_session
from tripstrata.sources.database import Database
from tripstrata.sources.tables import (
    Lake,
    Table,
    overwrite_layer,
    require_disjoint_paths,
)
from tripstrata.sources.topics import (
    ArchivedTopic,
    FolderTopic,
    KafkaTopic,
    Topic,
    WritableTopic,
)
from tripstrata.streaming import feeds, ingest, summaries
from tripstrata.streaming.runner import AVAILABLE_NOW_TRIGGER

# A password on the command line would be visible to every user of the machine.
PASSWORD_ENV_VAR = "TRIPSTRATA_JDBC_PASSWORD"

_MAX_DISPLAY_ROWS = 200


def query(
    spark: SparkSession, name: str, data_dir: str, target: Table | None = None
) -> DataFrame | None:
    """Run a predefined query on a data directory, and write the result or show the first rows."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    if target is None:
        return queries[name](spark, data_dir)
    require_disjoint_paths(spark, data_dir, target.path)
    return overwrite_layer(queries[name](spark, data_dir), target)


JOBS = (
    trips.convert_trips,
    trips.head_trips,
    trips.publish_trips,
    trips.import_trip_csv,
    trips.backfill_bronze,
    ingest.ingest_bronze,
    ingest.check_bronze,
    layers.build_silver,
    layers.quarantine_rejects,
    quarantine.replay_quarantine,
    layers.deduplicate_silver,
    layers.build_gold,
    layers.build_daily_summary,
    layers.build_vehicle_sketches,
    layers.compact_bronze,
    increments.refresh_silver_dates,
    increments.merge_gold_increment,
    totals.export_totals,
    totals.compact_totals,
    history.extend_gold_history,
    history.gold_as_of,
    erasure.erase_vehicles,
    serving.serve_points,
    serving.serve_new_points,
    serving.purge_repeated_points,
    serving.backfill_point_geometry,
    serving.assign_districts,
    indexes.index_points_by_place,
    indexes.index_points_by_vehicle,
    indexes.extend_place_index,
    indexes.extend_vehicle_index,
    chain.run_chain,
    dashboard.inspect_table,
    dashboard.refresh_dashboard,
    dashboard.export_points_csv,
    dashboard.build_dashboard_cube,
    dashboard.radius_search,
    dashboard.nearest_points,
    dashboard.area_search,
    dashboard.explore_serving_table,
    dashboard.vehicle_speed_series,
    sharing.release_anonymous_trips,
    sharing.export_vehicle_tracks,
    reports.report_schema_drift,
    reports.plan_duties,
    reports.plan_empty_moves,
    ingest.stream_silver,
    summaries.stream_gold,
    summaries.stream_latest_positions,
    summaries.stream_window_kpis,
    summaries.stream_zone_demand,
    summaries.stream_vehicle_shifts,
    feeds.stream_deduplicate,
    feeds.compact_loads,
    feeds.stream_serve_points,
    feeds.stream_site_alerts,
    predictions.predict_trip_time,
    predictions.predict_fare,
    predictions.predict_point_speed,
    predictions.forecast_zone_demand,
    query,
)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _instant,
}
_TOPIC_TYPES = {Topic, WritableTopic}
# Parameters of these types get an option for each of their fields.
_OPTION_GROUP_TYPES = {Selection, Area}


def _get_annotation_types(annotation: object) -> set:
    is_union = get_origin(annotation) in (Union, UnionType)
    return set(get_args(annotation) if is_union else [annotation]) - {NoneType}


def _get_job_parameters(job: Callable) -> list[tuple[str, set, object]]:
    """Return the name, accepted types and default of each parameter except ``spark``."""
    hints = get_type_hints(job)
    return [
        (name, _get_annotation_types(hints[name]), parameter.default)
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_types: set, default: object
) -> None:
    if group_types := param_types & _OPTION_GROUP_TYPES:
        for field in _get_job_parameters(*group_types):
            _add_option(parser, *field)
        return
    if name == "trigger":
        trigger_group = parser.add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--until-caught-up", action="store_true", help="stop when input runs out"
        )
        trigger_group.add_argument(
            "--every", metavar="INTERVAL", help="time between batches, as '5 minutes'"
        )
        return
    required = default is inspect.Parameter.empty
    help_text = None if required or default is None else "default: %(default)s"
    if param_types & _TOPIC_TYPES:
        help_text = "kafka://SERVERS/TOPIC, archive:TABLE or a folder of JSON lines"
        parser.add_argument(
            "--topic-option", type=_pair, action="append", metavar="KEY=VALUE"
        )
    if Database in param_types:
        help_text = (
            "a table's path or a JDBC URL" if Table in param_types else "a JDBC URL"
        )
        parser.add_argument("--jdbc-table", default=Database.table)
        parser.add_argument(
            "--jdbc-user", help=f"the password is read from {PASSWORD_ENV_VAR}"
        )
        parser.add_argument(
            "--jdbc-option",
            type=_pair,
            action="append",
            metavar="KEY=VALUE",
            help="as driver=CLASS",
        )
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=next(
            (
                _TYPE_PARSERS[param_type]
                for param_type in param_types
                if param_type in _TYPE_PARSERS
            ),
            str,
        ),
        nargs="+" if list[str] in param_types else None,
        required=required,
        default=None if required else default,
        help=help_text,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripstrata", description="Jobs for trip and GPS data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, *parameter)
        subparser.add_argument(
            "--format", default="parquet", help="of the tables; also 'delta'"
        )
    return parser


def _build_topic(uri: str, args: argparse.Namespace) -> Topic:
    topic_options = dict(args.topic_option or ())
    if uri.startswith("kafka://"):
        servers, _, name = uri.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name, topic_options)
    if uri.startswith("archive:"):
        return ArchivedTopic(
            Table(uri.removeprefix("archive:"), args.format), topic_options
        )
    return FolderTopic(uri, topic_options)


def _resolve_argument(name: str, param_types: set, args: argparse.Namespace) -> object:
    if group_types := param_types & _OPTION_GROUP_TYPES:
        (group_type,) = group_types
        return group_type(
            *(getattr(args, field.name) for field in dataclasses.fields(group_type))
        )
    if name == "trigger":
        interval_trigger = {"processingTime": args.every} if args.every else None
        return AVAILABLE_NOW_TRIGGER if args.until_caught_up else interval_trigger
    value = getattr(args, name)
    if value is None:
        return None
    if Database in param_types and (
        Table not in param_types or value.startswith("jdbc:")
    ):
        jdbc_options = {
            "user": args.jdbc_user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        jdbc_options |= dict(args.jdbc_option or ())
        return Database(
            value,
            args.jdbc_table,
            {k: v for k, v in jdbc_options.items() if v is not None},
        )
    if param_types & _TOPIC_TYPES:
        return _build_topic(value, args)
    if Table in param_types:
        # Trip files are external inputs, so they are Parquet regardless of the lake's table format.
        return Table(value, "parquet" if name == "trip_file" else args.format)
    return Lake(value, args.format) if Lake in param_types else value


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = args.job
    spark = build_session(
        job.__name__, settings=DELTA_SETTINGS if args.format == "delta" else {}
    )
    try:
        result = job(
            spark,
            **{
                name: _resolve_argument(name, param_types, args)
                for name, param_types, _ in _get_job_parameters(job)
            },
        )
    except ValueError as error:
        raise SystemExit(f"{__package__}: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
