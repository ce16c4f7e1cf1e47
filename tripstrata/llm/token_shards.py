"""Token ID storage, compressed with one Re-Pair grammar per shard and written and read on the executors.

A store is a directory with two Parquet tables. ``shards`` has one row per batch of consecutive documents,
holding their IDs, their token counts and the four grammar arrays. Each array stores uint32 values as four
byte planes, least significant first, so the unused high bits compress well. ``parts`` has one row per write
partition, holding its global token offset. It is written last, so its presence marks the store as complete.
"""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata.llm.batches import sizes_to_offsets, rebatch, to_utf8_bytes
from tripstrata.llm.encoding import Encoder
from tripstrata.llm.frames import LARGE_ROW_OPTIONS, join_broadcast_or_salted
from tripstrata.llm.grammar import Grammar, compress

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = (
    "part int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, terminals long, "
    "left binary, right binary, lengths binary, sequence binary"
)
_PART_SCHEMA = "part int, part_start long"
# Spark part file names contain the task's partition ID and a per-task file counter.
_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(folder, name)


def stored_order() -> list[Column]:
    """Return sort keys that restore Spark's write order. Numbers in file names may have any number of digits."""
    file_name = F.input_file_name()
    file_numbers = (
        F.regexp_extract(file_name, _PART_FILE_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return [
        *file_numbers,
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1)
        .view("<i4")
        .ravel()
    )


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar(
                shard["terminals"],
                *(_from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAYS),
            )


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    shard_bytes: int = 2 << 20,
) -> None:
    """Tokenize each text without truncation, append ``eos_token_id``, and write documents sorted by ``order_by``.

    Each shard holds whole documents totalling about ``shard_bytes`` of text. A null or empty text yields only
    the EOS token. Null keys sort first, and ties are broken by a hash of the text. The tokenizer file is
    only needed on the driver. ``path`` must not already contain a store. Empty input produces an empty
    store. A task needs about 30 bytes of memory per byte of its largest shard.
    """
    spark = docs.sparkSession
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_token = 0
        for batch in rebatch(batches, shard_bytes):
            if "encoder" not in tokenizer_broadcast.value:
                tokenizer_broadcast.value["encoder"] = Encoder(
                    tokenizer_broadcast.value["definition"]
                )
            token_ids, token_counts = tokenizer_broadcast.value["encoder"].encode(
                batch["text"]
            )
            grammar = compress(
                np.insert(token_ids, np.cumsum(token_counts), eos_token_id)
            )
            shard = {
                "part": TaskContext.get().partitionId(),
                "first_token": first_token,
                "n_tokens": len(token_ids) + len(token_counts),
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_tokens": token_counts + 1,
                "terminals": grammar.terminals,
            } | {
                name: _to_byte_planes(getattr(grammar, name))
                for name in _GRAMMAR_ARRAYS
            }
            first_token += shard["n_tokens"]
            yield pa.RecordBatch.from_pylist([shard], schema)

    sort_keys = {
        f"key_{i}": F.col(key) if isinstance(key, str) else key
        for i, key in enumerate(order_by)
    }
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        to_utf8_bytes().alias("text"),
        *(v.alias(k) for k, v in sort_keys.items()),
    )
    sorted_docs = keyed_docs.orderBy(*sort_keys, F.xxhash64("text")).select(
        "doc_id", "text"
    )
    sorted_docs.mapInArrow(encode_shards, _SHARD_SCHEMA).write.options(
        **LARGE_ROW_OPTIONS
    ).parquet(f"{path}/shards", compression="zstd")

    part_sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's shards and add ``shard_start``, the global token offset of each shard."""
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    joined = join_broadcast_or_salted(shards, parts, ["part"], "inner", parts.count())
    return joined.withColumn("shard_start", F.col("part_start") + F.col("first_token"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            offsets = sizes_to_offsets(np.array(shard["doc_tokens"]))
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(grammar.expand()),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["shard_start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(offsets) - 1, buffers
                    ),
                }
            )

    return read_shards(spark, path).mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard."""

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            shard_start = shard["shard_start"]
            token_ids = pa.array(
                [grammar.expand(start - shard_start, stop - shard_start)],
                pa.list_(pa.int32()),
            )
            yield pa.record_batch(
                {"start": [max(start, shard_start)], "ids": token_ids}
            )

    overlap_condition = (
        f"greatest(shard_start, {start:d}) < least(shard_start + n_tokens, {stop:d})"
    )
    overlapping_shards = read_shards(spark, path).where(overlap_condition)
    return overlapping_shards.mapInArrow(extract_range, "start long, ids array<int>")
