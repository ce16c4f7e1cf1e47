"""Exact token counts using a two-tier lookup of pre-token lengths, without shuffling pre-tokens.

A text's token count is the sum over its pre-tokens, and most pre-tokens are frequent. The first tier is
a compact broadcast hash table of their lengths. Misses fall back to the second tier, a fixed-size cache
in each worker, and only misses in both tiers reach the tokenizer. Both tiers compare whole pre-tokens,
so their contents affect performance but never the counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripstrata.llm.batches import (
    TEXT_BATCH_BYTES,
    sizes_to_offsets,
    rebatch,
    to_utf8_bytes,
    with_text_columns,
)
from tripstrata.llm.frames import shields_columns
from tripstrata.llm.pretokens import (
    KEY_BYTES,
    PretokenTable,
    Vocabulary,
    read_tokenizer,
    split_pretokens,
    table_keys,
)

_COUNT_TASKS = 4
# Each worker's cache uses 28 bytes per slot.
_CACHE_SLOTS = 1 << 21


def _merge_top_counts(partial_counts: list[pa.Table], entries: int) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("pretoken", use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return (
        totals.rename_columns({"uses_sum": "uses"})
        .sort_by([("uses", "descending")])
        .slice(0, entries)
    )


def find_frequent_pretokens(
    docs: DataFrame, entries: int = 1 << 17, sample_size: int = 8192
) -> pa.Array:
    """Return up to ``entries`` pre-tokens to broadcast, in descending order of frequency.

    Candidates are the pre-tokens that repeat in a corpus-wide sample of about ``sample_size`` texts.
    Four tasks count them, and each sends at most ``entries`` short pre-tokens to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_counts = []
        for batch in rebatch(batches, 4 * TEXT_BATCH_BYTES):
            pretokens, codes, _ = split_pretokens(batch["text"])
            counts = pa.table(
                {"pretoken": pretokens.cast(pa.binary()), "uses": np.bincount(codes)}
            )
            top_counts = [
                _merge_top_counts(
                    [
                        *top_counts,
                        counts.filter(
                            pc.binary_length(pretokens).to_numpy() <= KEY_BYTES
                        ),
                    ],
                    entries,
                )
            ]
        for table in top_counts:
            yield from table.filter(pc.field("uses") > 1).to_batches()

    sample = docs.select(to_utf8_bytes().alias("text")).sample(
        min(sample_size / max(docs.count(), 1), 1.0), seed=0
    )
    partial_counts = (
        sample.repartition(_COUNT_TASKS)
        .mapInArrow(count_partition, "pretoken binary, uses long")
        .toArrow()
    )
    return _merge_top_counts([partial_counts], entries)["pretoken"].combine_chunks()


def build_length_table(vocabulary: Vocabulary, pretokens: pa.Array) -> PretokenTable:
    """Build the first-tier lookup table from pre-token to token count, using 25 bytes per slot."""
    table = PretokenTable.empty(2 * len(pretokens), np.uint8)
    if not vocabulary.whole:
        lengths = vocabulary.encode(pretokens)[1]
        fits_uint8 = lengths <= np.iinfo(np.uint8).max
        table.put(table_keys(pretokens)[fits_uint8], lengths[fits_uint8], evict=False)
    return table


class TokenCounter:
    """A per-worker two-tier token counter. ``encoded`` is the number of pre-tokens sent to the tokenizer."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        frequent: PretokenTable,
        cache_slots: int = _CACHE_SLOTS,
    ):
        self._vocabulary = vocabulary
        self._frequent = frequent
        self._cache = PretokenTable.empty(cache_slots, np.int32)
        self.encoded = 0

    def count(self, texts: pa.Array) -> np.ndarray:
        pretokens, codes, offsets = split_pretokens(
            texts, self._vocabulary.prefix, self._vocabulary.whole
        )
        keys = table_keys(pretokens)
        lengths = self._frequent.get(keys)
        table_misses = np.flatnonzero(lengths < 0)
        lengths[table_misses] = self._cache.get(keys[table_misses])
        cache_misses = np.flatnonzero(lengths < 0)
        lengths[cache_misses] = self._vocabulary.encode(pretokens.take(cache_misses))[1]
        self._cache.put(keys[cache_misses], lengths[cache_misses])
        self.encoded += len(cache_misses)
        return np.diff(sizes_to_offsets(lengths[codes])[offsets])


@shields_columns
def count_tokens(
    docs: DataFrame, tokenizer_path: str, frequent: pa.Array | None = None
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``: the UTF-8 byte length and token count of each full text.

    Counts match ``tokenizers`` for a ``.json`` file and ``sentencepiece`` for a ``.model`` file,
    excluding BOS and EOS tokens. Special-token strings follow the library's default handling.
    Pass an earlier ``find_frequent_pretokens`` result as ``frequent`` to skip sampling, which also
    allows ``docs`` to be a streaming DataFrame.

    Null text is treated as empty and gets zero counts. Each row is counted independently, including
    duplicates, and empty input gives an empty result. A worker needs about 60 MB for its cache plus
    10 bytes per byte of its longest text.
    """
    definition = read_tokenizer(tokenizer_path)
    table = build_length_table(
        Vocabulary(*definition),
        find_frequent_pretokens(docs) if frequent is None else frequent,
    )
    # Workers reuse a broadcast value across tasks, so the counter stored in it keeps its cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition, "table": tuple(table)}
    )

    def count_batch(texts: pa.Array) -> dict[str, object]:
        state = broadcast_state.value
        if "counter" not in state:
            state["counter"] = TokenCounter(
                Vocabulary(*state["definition"]), PretokenTable(*state["table"])
            )
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": state["counter"].count(texts),
        }

    return with_text_columns(docs, count_batch, "n_bytes long, n_tokens long")
