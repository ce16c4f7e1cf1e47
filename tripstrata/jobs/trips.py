"""Trip file ingestion jobs: convert to and from CSV, publish to the event topic, or backfill bronze."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.operators import trips
from tripstrata.operators.columns import with_computed_once
from tripstrata.operators.events import encode_events, to_bronze
from tripstrata.sources import csv_records
from tripstrata.sources.csv_files import (
    ORDERED_ROWS_PER_TASK,
    read_trip_records,
    write_csv,
)
from tripstrata.sources.tables import (
    Table,
    append_layer,
    overwrite_layer,
    read_layer,
    require_disjoint_paths,
)
from tripstrata.sources.topics import WritableTopic
from tripstrata.sources.workspace import checkpoint_df

log = logging.getLogger(__name__)


def scan_trips(spark: SparkSession, trip_file: Table) -> DataFrame:
    """Read all columns of the trip file and log their names."""
    trips_df = read_layer(spark, trip_file)
    log.info("Columns of %s: %s", trip_file.path, ", ".join(trips_df.columns))
    return trips_df


def convert_trips(spark: SparkSession, trip_file: Table, csv_folder: str) -> None:
    """Convert the whole trip file to CSV with a header row, overwriting the folder."""
    require_disjoint_paths(spark, trip_file.path, csv_folder)
    write_csv(scan_trips(spark, trip_file), csv_folder)


def head_trips(
    spark: SparkSession, trip_file: Table, csv_folder: str, count: int = 50_000
) -> None:
    """Write the first ``count`` trips, in file order, to a CSV extract for test runs."""
    require_disjoint_paths(spark, trip_file.path, csv_folder)
    if count > ORDERED_ROWS_PER_TASK:
        raise ValueError(
            f"An extract holds at most {ORDERED_ROWS_PER_TASK} trips; convert the whole file instead."
        )
    write_csv(trips.head_trips(scan_trips(spark, trip_file), count), csv_folder)


def publish_records(
    trips_df: DataFrame, topic: WritableTopic, missing_id: str | None = None
) -> int:
    """Publish each trip as one JSON event with defaults filled in, and return the number published."""
    events_df = trips.fill_trip_defaults(trips.normalize_trips(trips_df, missing_id))
    observation = Observation()
    topic.publish(
        encode_events(events_df).observe(observation, F.count("*").alias("trips"))
    )
    log.info("Read and published %d trips", observation.get["trips"])
    return observation.get["trips"]


def publish_trips(
    spark: SparkSession,
    csv_folder: str,
    topic: WritableTopic,
    missing_id: str | None = None,
) -> int:
    """Publish trips from CSV files with header rows to the event topic."""
    return publish_records(read_trip_records(spark, csv_folder), topic, missing_id)


def import_trip_csv(
    spark: SparkSession, csv_files: str, target: Table, quarantine: Table
) -> DataFrame:
    """Parse CSV files, overwriting ``target`` with typed trip records and ``quarantine`` with malformed lines.

    ``csv_files`` is a file, folder or glob. A record has exactly the eleven trip columns in order, and may
    contain quoted line breaks. If no valid record starts at a line, only that line is rejected; empty lines
    and headers are skipped. Each output row has its source file, ``line_no`` and ``record_no``, which numbers
    the file's records and rejected lines together. Returns record and rejected line counts per file.
    """
    require_disjoint_paths(spark, csv_files, target.path, quarantine.path)
    fields = schemas.TRIP_RECORD.fields[1:]
    line = F.col("csv_line")
    is_header = line.startswith(f"{fields[0].name},") | line.startswith(
        f'"{fields[0].name}","{fields[1].name}",'
    )
    merged_lines_df = csv_records.join_quoted_lines(
        csv_records.read_lines(spark, csv_files), len(fields), is_header
    )
    numbered_df = csv_records.with_running_count(
        merged_lines_df.filter((line != "") & ~is_header), "record_no"
    )
    # The path is a URI, where a plus sign is literal, so escape it to avoid decoding it as a space.
    file_name = F.url_decode(
        F.replace(F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    cells = csv_records.split_fields(line, len(fields))
    split_df = with_computed_once(
        numbered_df.withColumn("file_name", file_name), "cells", cells
    )
    lineage_cols = ("file_path", "file_name", "line_no", "record_no")
    is_rejected = F.col("cells").isNull()
    parsed_df = checkpoint_df(
        split_df.select(
            *lineage_cols, "cells", F.when(is_rejected, line).alias("rejected_line")
        )
    )
    typed_cols = (
        trips.parse_csv_cell(F.col("cells")[i], field).alias(field.name)
        for i, field in enumerate(fields)
    )
    overwrite_layer(
        parsed_df.filter(~is_rejected).select(*lineage_cols, *typed_cols), target
    )
    overwrite_layer(parsed_df.filter(is_rejected).drop("cells"), quarantine)
    count_exprs = F.count("cells").alias("record_count"), F.count(
        "rejected_line"
    ).alias("rejected_count")
    return parsed_df.groupBy("file_name", "file_path").agg(*count_exprs)


def backfill_bronze(spark: SparkSession, trip_file: Table, bronze: Table) -> None:
    """Append a historical trip file to bronze, using the same column names and defaults as published events."""
    events_df = trips.fill_trip_defaults(
        trips.normalize_trips(scan_trips(spark, trip_file))
    )
    append_layer(to_bronze(events_df), bronze)
