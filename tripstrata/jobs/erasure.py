"""Jobs that erase vehicles from stored tables on request and report row counts for auditing.

Plain Parquet has no row-level deletes, and the smallest unit Spark can overwrite is a partition. Only
partitions with a matching row are therefore reread and rewritten. Their retained rows are first staged
in the shared workspace, so the files being overwritten never hold the only copy.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from posixpath import basename
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripstrata import schemas
from tripstrata.functions.spellings import matches_normalized_id
from tripstrata.functions.times import event_date
from tripstrata.jobs.indexes import refresh_index
from tripstrata.operators.joins import join_lookup, join_null_safe
from tripstrata.settings import MAX_BROADCAST_ROWS
from tripstrata.sources.files import Location
from tripstrata.sources.tables import (
    Table,
    has_data,
    is_stream_sink,
    create_empty_df,
    overwrite_layer,
    overwrite_partitions,
    get_partition_columns,
    read_layer,
    require_disjoint_paths,
)
from tripstrata.sources.workspace import (
    cached,
    checkpoint_df,
    new_workspace,
    run_concurrently,
)

log = logging.getLogger(__name__)


def _require_rewritable(spark: SparkSession, table: Table) -> None:
    if not Location(spark, table.path).exists():
        raise ValueError(f"There is no table in {table.path}.")
    if table.is_transactional:
        raise ValueError(
            f"{table.path} keeps its old versions. Use the format's own DELETE and VACUUM."
        )
    if is_stream_sink(spark, table):
        raise ValueError(
            f"{table.path} is written by a stream, whose log names its files. Use a compacted copy."
        )


def _read_merged_schema(spark: SparkSession, table: Table) -> StructType:
    """Merge the schemas of all files. Partition columns stay strings so a rewrite uses the same directory names."""
    partition_cols = get_partition_columns(spark, table)
    schema = spark.read.load(table.path, table.format, mergeSchema=True).schema
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in partition_cols
                else field
            )
            for field in schema
        ]
    )


def _count_ids(rows: DataFrame, vehicle_ids: Sequence[str], *per: Column) -> DataFrame:
    """Count rows by ``per``, ``event_date`` and ``vehicle_id``, then set non-matching ids to null."""
    date_col = (
        event_date() if "event_time" in rows.columns else F.lit(None).cast("date")
    )
    counts_df = rows.groupBy(*per, date_col.alias("event_date"), "vehicle_id").count()
    return counts_df.withColumn(
        "vehicle_id", F.when(matches_normalized_id(vehicle_ids), F.col("vehicle_id"))
    )


def _count_rows_by_partition(rows: DataFrame, vehicle_ids: Sequence[str]) -> DataFrame:
    """Count rows by partition ``folder``, ``event_date`` and ``vehicle_id``, grouping non-matching ids under null."""
    file_counts_df = _count_ids(
        rows, vehicle_ids, F.col("_metadata.file_path").alias("file")
    )
    partition_path = F.regexp_replace("file", r"/[^/]*\z", "").alias("folder")
    return file_counts_df.groupBy(partition_path, "event_date", "vehicle_id").agg(
        F.sum("count").alias("count")
    )


def _sum_counts_by_date(
    counts_df: DataFrame, total_col: str, **parts: Column
) -> DataFrame:
    """Sum counts by date into ``total_col``, and add a conditional sum for each predicate in ``parts``."""
    sums = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in parts.items()
    )
    return counts_df.groupBy("event_date").agg(F.sum("count").alias(total_col), *sums)


def _collect_partition_stats(counts_df: DataFrame) -> list[Row]:
    """Collect the number of ``rows``, ``groups`` and matching groups (``hits``) for each partition ``folder``."""
    aggregates = (
        F.sum("count").alias("rows"),
        F.count("*").alias("groups"),
        F.count("vehicle_id").alias("hits"),
    )
    return counts_df.groupBy("folder").agg(*aggregates).collect()


def _read_partitions(
    table: Table, table_df: DataFrame, partitions: Sequence[Row]
) -> tuple[DataFrame, set[str]]:
    """Return the rows in the given partitions and the paths of all other files in the table."""
    spark = table_df.sparkSession
    if not partitions:
        selected_df = table_df.limit(0)
    elif get_partition_columns(spark, table):
        paths = [unquote(row.folder) for row in partitions]
        selected_df = spark.read.load(
            paths, table.format, table_df.schema, basePath=table.path
        )
    else:
        selected_df = table_df
    all_files, selected_files = (
        {urlsplit(file).path for file in df.inputFiles()}
        for df in (table_df, selected_df)
    )
    return selected_df, all_files - selected_files


def _rewrite_partitions(
    table: Table, rows: DataFrame, partitions: Sequence[Row], counts_df: DataFrame
) -> None:
    """Overwrite the given ``partitions``, retaining only the ``rows`` whose vehicle id does not match."""
    spark = counts_df.sparkSession
    partition_cols = get_partition_columns(counts_df.sparkSession, table)
    id_variants_df = counts_df.select("vehicle_id").dropna().distinct()
    # The hit count is an upper bound on the id variants, so count them only if it exceeds the broadcast limit.
    hit_count = sum(row.hits for row in partitions)
    max_variants = (
        hit_count
        if hit_count <= MAX_BROADCAST_ROWS.get(spark)
        else id_variants_df.count()
    )
    staging_table = Table(new_workspace(spark, "erasure"))
    overwrite_layer(
        join_lookup(rows, id_variants_df, ["vehicle_id"], "anti", max_variants),
        staging_table,
    )
    retained_df = read_layer(spark, staging_table, rows.schema)
    recovery_note = f"The rows to keep in the touched folders of {table.path} are in {staging_table.path}."
    log.info("%s They stay there if the rewrite dies.", recovery_note)
    try:
        if partition_cols:
            overwrite_partitions(retained_df, table, partition_cols)
            for partition_path in (
                unquote(row.folder) for row in partitions if row.hits == row.groups
            ):
                overwrite_layer(
                    retained_df.drop(*partition_cols).limit(0),
                    Table(partition_path, table.format),
                )
        else:
            overwrite_layer(retained_df, table)
    except Exception as exc:
        exc.add_note(recovery_note)
        raise
    Location(spark, staging_table.path).discard()
    log.info("Rewrote %d folders of %s", len(partitions), table.path)


def erase_from_table(
    spark: SparkSession, table: Table, vehicle_ids: Sequence[str]
) -> DataFrame:
    """Erase vehicles from any table with a ``vehicle_id``, and return before and after row counts per UTC date.

    The result is verified by rereading the rewritten partitions and listing the files in the others. Raises
    ``RuntimeError`` if a matching row remains, any other row is missing, or a file was added or removed elsewhere.
    """
    _require_rewritable(spark, table)
    if not has_data(spark, table):
        return create_empty_df(spark, schemas.ERASURE).drop("layer")
    schema = _read_merged_schema(spark, table)
    table_df = spark.read.load(table.path, table.format, schema)
    is_match = F.col("vehicle_id").isNotNull()

    # Unlike the daily totals, these counts contain vehicle ids, so do not checkpoint them to the shared workspace.
    with cached(_count_rows_by_partition(table_df, vehicle_ids)) as counts_df:
        partition_stats = _collect_partition_stats(counts_df)
        affected_partitions = [row for row in partition_stats if row.hits]
        is_untouched = ~F.col("folder").isin(
            [row.folder for row in affected_partitions]
        )
        before_df = checkpoint_df(
            _sum_counts_by_date(
                counts_df,
                "rows_before",
                rows_erased=is_match,
                rows_untouched=is_untouched,
            )
        )
        affected_df, other_files_before = _read_partitions(
            table, table_df, affected_partitions
        )
        if affected_partitions:
            _rewrite_partitions(table, affected_df, affected_partitions, counts_df)
    refresh_index(
        spark,
        table,
        {basename(row.folder): row.rows for row in partition_stats if not row.hits},
    )

    rewritten_df, other_files_after = _read_partitions(
        table, spark.read.load(table.path, table.format, schema), affected_partitions
    )
    after_df = _sum_counts_by_date(
        _count_ids(rewritten_df, vehicle_ids), "rows_rewritten", rows_missed=is_match
    )
    joined_df = join_null_safe(before_df, after_df, ["event_date"], "full").fillna(0)
    audit_df = checkpoint_df(
        joined_df.withColumn("rows_after", F.expr("rows_untouched + rows_rewritten"))
    )
    mismatches_df = audit_df.filter(
        "rows_missed > 0 OR rows_before != rows_after + rows_erased"
    )
    if other_files_after != other_files_before or not mismatches_df.isEmpty():
        raise RuntimeError(
            f"{table.path} does not hold exactly the rows that were to stay. Was it written meanwhile?"
        )
    return audit_df.select(*schemas.ERASURE.names[1:])


def erase_vehicles(
    spark: SparkSession,
    vehicle_ids: list[str],
    bronze: Table | None = None,
    silver: Table | None = None,
    gold: Table | None = None,
    serving: Table | None = None,
    quarantine: Table | None = None,
) -> DataFrame:
    """Erase vehicles from the given tables, and return before and after row counts per table and UTC date.

    Id matching ignores whitespace, case and Unicode normalization form; null ids never match. The job
    is idempotent. No other job may write to the tables while it runs.
    """
    optional_tables = {
        "bronze": bronze,
        "silver": silver,
        "gold": gold,
        "serving": serving,
        "quarantine": quarantine,
    }
    tables = {
        layer: table for layer, table in optional_tables.items() if table is not None
    }
    if not tables or isinstance(vehicle_ids, str):
        raise ValueError("Give a list of vehicle ids and at least one table.")
    require_disjoint_paths(spark, *(table.path for table in tables.values()))
    for table in tables.values():
        _require_rewritable(spark, table)
    audit_dfs = run_concurrently(
        spark,
        *(
            partial(erase_from_table, spark, table, vehicle_ids)
            for table in tables.values()
        ),
    )
    labelled_dfs = (
        df.select(F.lit(layer).alias("layer"), "*")
        for layer, df in zip(tables, audit_dfs)
    )
    return reduce(lambda acc, df: acc.union(df), labelled_dfs)
