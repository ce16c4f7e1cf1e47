"""Helpers for starting streaming queries and replaying historical data through them."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstrata.sources.tables import Table, append_layer

# Keyword arguments for ``DataStreamWriter.trigger``. Without any, micro-batches run back to back.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch with a unique load id that is stable across retries.

    Batch ids reset with a new checkpoint, so the load id also includes the checkpoint's query id.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "Streams need PySpark's pinned thread mode, which is the default."
            )
        write_batch(batch, f"stream-{query_id}-{batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def split_by_arrival_time(
    rows: DataFrame, arrival_col: str, num_periods: int
) -> list[DataFrame]:
    """Split rows into ``num_periods`` equal time ranges on a non-null timestamp column."""
    min_ts, max_ts = rows.select(
        F.unix_micros(F.min(arrival_col)), F.unix_micros(F.max(arrival_col))
    ).first()
    if min_ts is None:
        return [rows]
    bounds = [
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // num_periods))
        for i in range(num_periods)
    ]
    periods = [rows.filter(F.col(arrival_col) >= start) for start in bounds]
    return [
        period.filter(F.col(arrival_col) < end)
        for period, end in zip(periods, bounds[1:])
    ] + periods[-1:]


def replay(
    batches: Iterable[DataFrame],
    source: Table,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Replay history through a streaming job: append each batch to its source, then restart it to catch up."""
    for batch in batches:
        append_layer(batch, source)
        start_query().awaitTermination()
