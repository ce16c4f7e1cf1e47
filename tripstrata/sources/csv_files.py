"""Lossless reads and writes of CSV directories, with headers and in a format that other tools can read."""

import csv
import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tripstrata.functions.numbers import nan_to_null
from tripstrata.operators.columns import with_computed_once
from tripstrata.operators.joins import join_lookup
from tripstrata.settings import get_parallelism
from tripstrata.sources.csv_records import has_odd_quotes, join_quoted_lines, read_lines
from tripstrata.sources.workspace import checkpoint_df

log = logging.getLogger(__name__)

# Spark's defaults would escape quotes with a backslash, drop NUL characters from quoted text, trim
# whitespace and truncate timestamps to milliseconds.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_OPTIONS = {
    **_QUOTE_OPTIONS,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Cap the file size, because a file with quoted line breaks is not splittable across tasks.
ROWS_PER_FILE = 1_000_000

# Spark's part-file names use five digits for the task number and three for the task's file counter.
# Beyond those limits the names no longer sort in order.
_ORDERED_TASKS = 100_000
ORDERED_ROWS_PER_TASK = 1000 * ROWS_PER_FILE

# The header of the daily trip files, up to the last column used to build an event.
TRIP_HEADER = (
    "hvfhs_license_num",
    "pickup_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "latitude",
    "longitude",
    "speed",
)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with the rows as CSV. Null, NaN and empty strings all become empty fields."""
    double_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DoubleType)
    ]
    rows.withColumns({name: nan_to_null(name) for name in double_cols}).write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        lineSep="\n",
        timestampFormat=_TIME_FORMAT,
        timestampNTZFormat=_TIME_FORMAT,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path, mode="overwrite")


def write_ordered_csv(rows: DataFrame, sort_by: Sequence[Column], path: str) -> None:
    """Like ``write_csv``, but globally sorted by the unique key ``sort_by`` when files are read in name order."""
    row_count = rows.count()
    if row_count > _ORDERED_TASKS * ORDERED_ROWS_PER_TASK // 4:
        raise ValueError(
            f"{row_count} rows need more files than can be named in order."
        )
    num_tasks = min(
        max(math.ceil(row_count / ROWS_PER_FILE), get_parallelism(rows.sparkSession)),
        _ORDERED_TASKS,
    )
    write_csv(
        rows.repartitionByRange(num_tasks, *sort_by).sortWithinPartitions(*sort_by),
        path,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files with a header row; empty fields become null.

    Without a schema, column names come from the header. All columns are strings unless ``infer_types``
    enables schema inference, which takes an extra pass over the files.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True)
    return reader.csv(path, schema=schema, inferSchema=infer_types)


def split_trip_lines(
    lines: DataFrame, header: Sequence[str] = TRIP_HEADER
) -> DataFrame:
    """Parse the complete CSV trip record in each ``csv_line`` into string columns.

    Blank lines and headers are skipped. Missing fields are null and extra fields are ignored.
    """
    line = F.col("csv_line")
    schema_ddl = ", ".join(f"`{name}` string" for name in header)
    records = lines.filter(line.rlike(r"\S") & ~line.startswith(f"{header[0]},"))
    return records.select(
        F.from_csv(line, schema_ddl, _QUOTE_OPTIONS).alias("trip")
    ).select("trip.*")


def _assemble_records(
    lines: DataFrame, num_fields: int, is_header: Column
) -> DataFrame:
    """Return each record's ``file_path`` and ``csv_line``. Only files with an odd-quote line are shuffled."""
    is_unpaired = has_odd_quotes(F.col("csv_line"))
    odd_quote_files = checkpoint_df(
        lines.filter(is_unpaired).select("file_path").distinct()
    )
    if not (num_files := odd_quote_files.count()):
        return lines
    merged = join_quoted_lines(
        join_lookup(lines, odd_quote_files, ["file_path"], "semi", num_files),
        num_fields,
        is_header,
    )
    num_malformed, example = (
        merged.filter(is_unpaired)
        .agg(F.count("*"), F.min(F.struct("file_path", "line_no")))
        .first()
    )
    if num_malformed:
        log.warning(
            "%d lines with a stray quote are read as a record each, first %s, line %d",
            num_malformed,
            *example,
        )
    single_line_records = join_lookup(
        lines, odd_quote_files, ["file_path"], "anti", num_files
    )
    return single_line_records.select("file_path", "csv_line").union(
        merged.drop("line_no")
    )


def read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Read trip CSV files with headers, from any tool, as strings without losing records to unbalanced quotes.

    A record may span lines if it is correctly quoted and has as many fields as the header. Any other
    line is treated as a separate record. The read fails if the files' headers differ.
    """
    lines = read_lines(spark, path)
    lower_line = F.lower("csv_line")
    first_col = TRIP_HEADER[0]
    is_header = lower_line.contains(first_col) & lower_line.rlike(
        rf'\A(?:.*,)?"?{first_col}"?(?:,.*)?\z'
    )
    header_row = lines.filter(is_header).first()
    if header_row is None:
        if not lines.isEmpty():
            raise ValueError(
                f"No file in {path} has a header that names {TRIP_HEADER[0]}."
            )
        return split_trip_lines(lines)
    header = next(csv.reader([header_row.csv_line]))
    header_error = F.raise_error(
        F.concat("file_path", F.lit(f" has another header than {header_row.file_path}"))
    )
    is_record = (
        F.when(~is_header, True)
        .when(F.col("csv_line") == header_row.csv_line, False)
        .otherwise(header_error)
    )
    # A plain filter would be pushed down to the lines inside a multiline record, which may look like a header.
    flagged = with_computed_once(
        _assemble_records(lines, len(header), is_header), "is_record", is_record
    )
    return split_trip_lines(flagged.filter("is_record"), header)
