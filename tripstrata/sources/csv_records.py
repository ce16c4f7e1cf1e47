"""Record parsing for CSV files from any tool, which may contain both quoted line breaks and unbalanced quotes.

Spark's multiline reader reads a whole file in one task and loses records after an unbalanced quote.
This module reads files line by line, across all their input splits. A line with an odd number of quotes
either opens or closes a field, so a multiline record spans from one such line to the next. Each line
is evaluated independently for both cases, and summed delimiter counts identify the spans that are
well-formed records with the expected number of fields. Every other line is a separate record, so a
malformed line never corrupts its neighbors.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.operators.joins import join_lookup
from tripstrata.operators.slicing import max_rows_per_slice
from tripstrata.settings import MIN_SLICE_ROWS
from tripstrata.sources.workspace import checkpoint_df

# A field is either fully quoted, with inner quotes doubled, or has no quote, comma or line break.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def has_odd_quotes(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1


def split_fields(text: Column, num_fields: int) -> Column:
    """Split a record into unquoted fields, empty ones as null. Return null unless it has exactly ``num_fields``."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'),
            F.when(field.startswith('"'), unescaped).otherwise(field),
        )

    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(
        text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}+\z"),
        F.transform(fields, unquote),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``csv_line`` of a file, directory or glob, with its ``ending``, ``file_path`` and ``split``.

    Lines may end with LF, CR or CRLF.
    """
    terminated = F.concat("value", F.lit("\n"))
    cr_lines = F.when(
        F.instr("value", "\r").between(1, F.length("value") - 1),
        F.split(terminated, r"(?<=\r)(?!\n)"),
    )
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split"),
        F.explode(cr_lines.otherwise(F.array(terminated))).alias("whole"),
    )
    ending = (
        F.when(F.col("whole").endswith("\r\n"), "\r\n")
        .when(F.col("whole").endswith("\r"), "\r")
        .otherwise("\n")
    )
    return lines.withColumns(
        {"csv_line": F.rtrim("whole", F.lit("\r\n")), "ending": ending}
    ).drop("whole")


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file ``line_no``. Lines are checkpointed first, as a rescan might split the files differently."""
    indexed = checkpoint_df(lines.withColumn("place", F.monotonically_increasing_id()))
    prior_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_path").orderBy("split")
    ) - F.count("*")
    offsets = checkpoint_df(
        indexed.groupBy("file_path", "split").agg(
            (prior_count + 1 - F.min("place")).alias("shift")
        )
    )
    with_offsets = join_lookup(
        indexed, offsets, ["file_path", "split"], "inner", offsets.count()
    )
    return with_offsets.selectExpr(
        "file_path", "place + shift AS line_no", "csv_line", "ending"
    )


def with_running_count(
    rows: DataFrame, output_col: str, condition: Column | None = None
) -> DataFrame:
    """Add a per-file running count, ordered by ``line_no``, of all rows or of those matching ``condition``.

    Rows are counted within small blocks of lines, and each block is offset by the total of the preceding blocks.
    The task count scales with the row count, so each task sorts about one slice even with few shuffle partitions.
    """
    spark = rows.sparkSession
    block_keys = ["file_path", "block"]
    count_expr = F.sum(F.lit(1) if condition is None else condition.cast("int"))
    with_blocks = rows.withColumn(
        "block", F.expr(f"line_no DIV {max(MIN_SLICE_ROWS.get(spark), 1)}")
    )
    offset = (
        F.sum(count_expr).over(Window.partitionBy("file_path").orderBy("block"))
        - count_expr
    )
    blocks = checkpoint_df(
        with_blocks.groupBy(*block_keys).agg(
            F.count("*").alias("size"), offset.alias("earlier")
        )
    )
    # The first block of a file has no offset, so the lookup stays small for a directory of many small files.
    has_offset = F.col("earlier") > 0
    total_rows, num_offsets = blocks.agg(
        F.coalesce(F.sum("size"), F.lit(1)), F.count_if(has_offset)
    ).first()
    partitioned = with_blocks.repartition(
        math.ceil(total_rows / max_rows_per_slice(spark, total_rows)), *block_keys
    )
    local_counts = partitioned.withColumn(
        output_col, count_expr.over(Window.partitionBy(*block_keys).orderBy("line_no"))
    )
    with_offsets = join_lookup(
        local_counts,
        blocks.filter(has_offset).drop("size"),
        block_keys,
        "left",
        num_offsets,
    )
    return with_offsets.select(
        *rows.columns,
        (F.col(output_col) + F.coalesce("earlier", F.lit(0))).alias(output_col),
    )


def _find_multiline_records(
    lines: DataFrame, num_fields: int, is_header: Column
) -> DataFrame:
    """Return the starting ``line_no`` and the ``last_line`` of each multiline record."""

    def count_commas(*parts: Column) -> Column:
        """Count the commas that delimit fields. Malformed text gets a count too high for a valid record."""
        text = F.concat(*parts)
        count = F.length(F.regexp_replace(text, '"[^"]*+"|[^",]++', ""))
        return F.when(
            text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), count
        ).otherwise(num_fields)

    line = F.col("csv_line")
    quote = F.lit('"')
    is_odd = F.col("is_odd")
    quoted_lines = lines.filter(line.contains(quote)).withColumn(
        "is_odd", has_odd_quotes(line)
    )
    quoted_lines = quoted_lines.select(
        "file_path",
        "line_no",
        "is_odd",
        F.when(~is_odd, count_commas(quote, line, quote))
        .when(is_header, num_fields)
        .otherwise(count_commas(line, quote))
        .alias("open"),
        F.when(is_odd, count_commas(quote, line)).alias("closed"),
    )
    # Span n (the ``stretch`` column) runs from the n-th odd-quote line of its file to the next.
    span_lines = with_running_count(
        checkpoint_df(quoted_lines.filter("is_odd OR open > 0")), "stretch", is_odd
    ).selectExpr(
        "file_path",
        "line_no",
        "is_odd",
        "stack(2, stretch, open, stretch - 1, closed) AS (stretch, commas)",
    )
    spans = span_lines.filter("commas IS NOT NULL").groupBy("file_path", "stretch")
    spans = spans.agg(
        F.min("line_no").alias("line_no"),
        F.max("line_no").alias("last_line"),
        ((F.count_if(is_odd) == 2) & (F.sum("commas") == num_fields - 1)).alias(
            "is_record"
        ),
    )
    # A line that closes a record cannot open the next, so keep every other span in a consecutive run.
    ranked = with_running_count(checkpoint_df(spans.filter("is_record")), "rank")
    runs = ranked.withColumn("run", F.col("stretch") - F.col("rank"))
    run_starts = runs.groupBy("file_path", "run").agg(F.min("stretch").alias("first"))
    record_spans = runs.join(run_starts, ["file_path", "run"]).filter(
        "(stretch - first) % 2 = 0"
    )
    return record_spans.select("file_path", "line_no", "last_line")


def join_quoted_lines(
    lines: DataFrame, num_fields: int, is_header: Column
) -> DataFrame:
    """Merge each multiline record from ``read_lines`` into one ``csv_line``, passing other lines through.

    Each row has its ``file_path`` and starting ``line_no``. The result is equivalent to scanning each file
    sequentially and consuming a record of ``num_fields`` fields wherever one starts, except at a header.
    """
    join_keys = ["file_path", "line_no"]
    lines = _with_line_numbers(lines)
    record_lines = _find_multiline_records(lines, num_fields, is_header)
    explode_expr = "explode(sequence(line_no, last_line)) AS line_no"
    record_lines = checkpoint_df(
        record_lines.selectExpr("file_path", "line_no AS start", explode_expr)
    )
    tagged = join_lookup(lines, record_lines, join_keys, "left", record_lines.count())
    grouped = tagged.filter("start IS NOT NULL").groupBy("file_path", "start")
    grouped = grouped.agg(
        F.expr(
            "sort_array(collect_list(struct(line_no, csv_line || ending AS whole))) AS pieces"
        )
    )
    merged = grouped.select(
        "file_path", "start", F.rtrim(F.array_join("pieces.whole", ""), F.lit("\r\n"))
    )
    return tagged.filter("start IS NULL").select(*join_keys, "csv_line").union(merged)
