"""Path-based tables: Parquet by default, or Delta if its package is installed."""

import math
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tripstrata.settings import MAX_FILES_PER_BATCH, get_parallelism
from tripstrata.sources.files import Location

# The metadata log that Spark's streaming file sink writes next to its data files.
_SINK_METADATA_DIR = "_spark_metadata"

# Target size range for files in date partitions; smaller files are only used to increase parallelism.
_MIN_ROWS_PER_FILE = 100_000
_MAX_ROWS_PER_FILE = 5_000_000
_NULL_DAY_SENTINEL = -(1 << 31)


@dataclass(frozen=True)
class Table:
    path: str
    format: str = "parquet"

    @property
    def is_transactional(self) -> bool:
        """Whether the format has a transaction log that stores the schema and provides atomic commits."""
        return self.format == "delta"


@dataclass(frozen=True)
class Lake:
    """A root directory that stores tables of one format, and other outputs, by name."""

    root: str
    format: str = "parquet"

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.folder(name), self.format)


def _find_first_data_entry(directory: Location) -> str | None:
    return next(
        (name for name in directory.names() if not name.startswith(("_", "."))), None
    )


def has_data(spark: SparkSession, table: Table) -> bool:
    return _find_first_data_entry(Location(spark, table.path)) is not None


def is_stream_sink(spark: SparkSession, table: Table) -> bool:
    """Return whether the table is a streaming file sink, whose readers list files from its metadata log."""
    return (Location(spark, table.path) / _SINK_METADATA_DIR).exists()


def get_partition_columns(spark: SparkSession, table: Table) -> list[str]:
    """Infer a table's partition columns from its directory names, outermost first."""
    columns = []
    directory = Location(spark, table.path)
    while "=" in (entry := _find_first_data_entry(directory) or ""):
        columns.append(entry.split("=")[0])
        directory = directory / entry
    return columns


def require_partitioning(
    spark: SparkSession, table: Table, columns: Sequence[str]
) -> None:
    """Raise if the table is partitioned differently, since readers silently miss rows in a mixed layout."""
    if has_data(spark, table) and get_partition_columns(spark, table) != list(columns):
        raise ValueError(
            f"{table.path} must be new, or partitioned by {', '.join(columns)}."
        )


def read_layer(
    spark: SparkSession, table: Table, schema: StructType | None = None
) -> DataFrame:
    """Read the current rows of a table.

    Passing a schema avoids the schema inference job and allows an empty partitioned table
    to be read.
    """
    reader = spark.read.format(table.format)
    if schema is None:
        return reader.load(table.path)
    if not table.is_transactional:
        reader = reader.schema(schema)
    return reader.load(table.path).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def read_or_empty(spark: SparkSession, table: Table, schema: StructType) -> DataFrame:
    """Like ``read_layer``, but return an empty DataFrame if the table has no data, as on a job's first run."""
    return (
        read_layer(spark, table, schema)
        if has_data(spark, table)
        else create_empty_df(spark, schema)
    )


def read_partitions(
    spark: SparkSession,
    table: Table,
    schema: StructType,
    column: str,
    values: Collection[str],
) -> DataFrame:
    """Read the top-level partitions of a table that match the given string values.

    Files in other partitions are never listed, so the cost does not grow with the table's history.
    """
    if table.is_transactional:
        return read_or_empty(spark, table, schema).filter(
            F.col(column).cast("string").isin(*values)
        )
    root = Location(spark, table.path)
    partition_paths = [
        partition.path
        for value in values
        if (partition := root / f"{column}={value}").exists()
    ]
    if not partition_paths:
        return create_empty_df(spark, schema)
    return spark.read.load(
        partition_paths, table.format, schema, basePath=table.path
    ).select(*schema.names)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age and limits the files per micro-batch.

    By default Spark permanently skips files a week older than the newest it has seen. The tradeoff
    of accepting them is that the stream tracks the name of every file.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH.get(spark), maxFileAge="36500d"
    )


def stream_layer(
    spark: SparkSession,
    table: Table,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an append-only table as a stream, starting with its existing rows."""
    reader = file_stream_reader(spark).format(table.format).options(**(options or {}))
    if table.is_transactional:
        return reader.load(table.path).select(*schema.names)
    path = table.path
    if Location(spark, path).is_file():
        # A file stream requires a directory or a glob, so turn the file name into a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.schema(schema).load(path)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any paths overlap, since overwriting files while reading them would lose data."""
    for first, second in combinations((Location(spark, path) for path in paths), 2):
        if first.overlaps(second):
            raise ValueError(
                f"{first.path} and {second.path} must be separate locations."
            )


def read_for_rebuild(
    spark: SparkSession, source: Table, schema: StructType, *targets: Table
) -> DataFrame:
    """Read a source table after checking that overwriting the targets cannot affect it."""
    require_disjoint_paths(spark, source.path, *(target.path for target in targets))
    return read_layer(spark, source, schema)


def rebalance_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Colocate the rows of each output partition to avoid writing many small files.

    Unlike a repartition, a rebalance lets Spark split skewed partitions.
    """
    return rows.hint("rebalance", *columns) if columns else rows


def repartition_by_date_volume(scan: DataFrame) -> DataFrame:
    """Repartition a file scan so that each ``event_date`` gets files in proportion to its row count.

    Rows are salted by source file name and row index. This is deterministic across task retries and,
    unlike a content hash, also distributes large numbers of duplicate rows.
    """
    spark = scan.sparkSession
    day_expr = f"coalesce(unix_date(event_date), {_NULL_DAY_SENTINEL})"
    rows_per_day = dict(scan.groupBy(F.expr(day_expr)).count().collect())
    total_rows = sum(rows_per_day.values())
    rows_per_file = min(
        max(total_rows // get_parallelism(spark), _MIN_ROWS_PER_FILE),
        _MAX_ROWS_PER_FILE,
    )
    skewed_days = [
        f"{day}, {math.ceil(count / rows_per_file)}"
        for day, count in rows_per_day.items()
        if count > rows_per_file
    ]
    if not skewed_days:
        return scan.repartition("event_date")
    num_files_expr = (
        f"coalesce(try_element_at(map({', '.join(skewed_days)}), {day_expr}), 1)"
    )
    salted = scan.withColumn(
        "file",
        F.expr(
            f"pmod(xxhash64(_metadata.file_name, _metadata.row_index), {num_files_expr})"
        ),
    )
    num_tasks = max(get_parallelism(spark), 4 * total_rows // rows_per_file)
    return salted.repartition(num_tasks, "event_date", "file").select(*scan.columns)


def overwrite_layer(
    rows: DataFrame, table: Table, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite an entire table, so that reruns are idempotent."""
    writer = rows.write.format(table.format).mode("overwrite")
    writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by).save(
        table.path
    )


def overwrite_partitions(
    rows: DataFrame, table: Table, partition_by: Sequence[str]
) -> None:
    """Dynamically overwrite the partitions present in ``rows``, leaving other partitions untouched."""
    require_partitioning(rows.sparkSession, table, partition_by)
    writer = rows.write.format(table.format).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).save(
        table.path
    )


def append_layer(rows: DataFrame, table: Table) -> None:
    """Append rows to a table, creating it if needed and preserving its partitioning."""
    spark = rows.sparkSession
    if is_stream_sink(spark, table):
        raise ValueError(
            f"{table.path} is written by a stream, and its readers would not see files added in"
            " any other way. Append to another table, or use a transactional format."
        )
    columns = get_partition_columns(spark, table)
    if not set(columns) <= set(rows.columns):
        raise ValueError(
            f"{table.path} is laid out by {', '.join(columns)}. Append to its source and copy that again."
        )
    writer = (
        rebalance_by(rows, columns)
        .write.format(table.format)
        .mode("append")
        .option("mergeSchema", True)
    )
    writer.partitionBy(*columns).save(table.path)


def append_stream(
    rows: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Append each micro-batch of a stream to a table exactly once, tracking progress in ``checkpoint``."""
    writer = rows.writeStream.format(table.format).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(**trigger) if trigger else writer).start(table.path)
