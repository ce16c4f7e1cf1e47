"""Benchmark contamination detection using Wu-Manber multi-pattern search (Wu and Manber, 1994).

Matching operates on words, and the patterns are all word n-grams of the benchmark items.
A cursor reads the last few words of a sliding window, called its block. A shift table gives how far the
window can advance without missing a match. When the shift is zero, the block's hash selects a bucket of
patterns, a hash of the preceding words filters the candidates, and an exact comparison verifies them.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import (
    distinct,
    build_list_array,
    concat_ranges,
    to_utf8_bytes,
    with_text_columns,
)
from tripstrata.llm.frames import join_broadcast_or_salted, shields_columns
from tripstrata.llm.words import NOT_ALPHANUMERIC, split_words
from tripstrata.sources.workspace import checkpoint_df, new_workspace

_BLOCK_WORDS = 3
# The scan is vectorized over many cursors, each covering a segment of this many positions.
_SEGMENT_WORDS = 96
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hash_ngrams(words: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of the ``length`` words before each end position."""
    hashes = np.zeros(len(ends), np.uint32)
    for offset in range(length, 0, -1):
        hashes = (hashes ^ (hashes >> 15) ^ words[ends - offset]) * _HASH_MULTIPLIER
    return hashes


def _bucket_keys(words: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Build a 64-bit key per window, with the block hash in the high bits and the prefix hash in the low bits."""
    block_size = min(_BLOCK_WORDS, length)
    return _hash_ngrams(words, ends, block_size).astype(np.uint64) << 32 | _hash_ngrams(
        words, ends - block_size, length - block_size
    )


def _extract_windows(words: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    return words[ends[:, None] + np.arange(-length, 0)]


class PatternTable(NamedTuple):
    """Distinct patterns of one length, sorted by bucket key. Pattern ``p`` occurs in ``items[firsts[p]:firsts[p + 1]]``."""

    shifts: np.ndarray
    keys: np.ndarray
    patterns: np.ndarray
    firsts: np.ndarray
    items: np.ndarray

    @classmethod
    def build(
        cls, words: np.ndarray, ends: np.ndarray, items: np.ndarray, length: int
    ) -> "PatternTable":
        """Build a table from the ``length``-word windows before ``ends``. ``items`` gives each window's source item."""
        block_size = min(_BLOCK_WORDS, length)
        hash_bits = min(len(ends).bit_length() + 5, 26)
        shifts = np.full(
            1 << hash_bits, length - block_size + 1, np.min_scalar_type(length)
        )
        for distance in range(length - block_size, -1, -1):
            shifts[
                _hash_ngrams(words, ends - distance, block_size) >> 32 - hash_bits
            ] = distance
        keys = _bucket_keys(words, ends, length)
        order = np.argsort(keys, kind="stable")
        windows = _extract_windows(words, ends[order], length)
        group_starts = np.flatnonzero(
            np.r_[True, (windows[1:] != windows[:-1]).any(axis=1)]
        )
        return cls(
            shifts,
            keys[order][group_starts],
            windows[group_starts],
            np.r_[group_starts, len(ends)],
            items[order],
        )

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate windows that the shift table cannot rule out."""
        length = self.patterns.shape[1]
        unused_bits = 33 - len(self.shifts).bit_length()
        cursors = np.arange(length, len(words) + 1, _SEGMENT_WORDS)
        limits = np.minimum(cursors + _SEGMENT_WORDS, len(words) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash_ngrams(words, cursors, min(_BLOCK_WORDS, length)) >> unused_bits
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and pattern index of every match."""
        length = self.patterns.shape[1]
        ends = self.stops(words)
        keys = _bucket_keys(words, ends, length)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        ends = np.repeat(ends, bucket_sizes)
        candidates = concat_ranges(bucket_starts, bucket_sizes)
        is_match = (
            _extract_windows(words, ends, length) == self.patterns[candidates]
        ).all(axis=1)
        return ends[is_match], candidates[is_match]


def _compile_patterns(
    items: pa.Table, window: int
) -> tuple[pa.Array, pa.Array, list[tuple]]:
    """Return the vocabulary, item ids, and one table per pattern length. Word id 0 means out of vocabulary."""
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    encoded = words.values().dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.uint32) + 1
    word_counts = words.counts()
    lengths = np.minimum(word_counts, window)
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_indices = np.flatnonzero(lengths == length)
        window_counts = word_counts[item_indices] - length + 1
        ends = concat_ranges(words.bounds[item_indices] + length, window_counts)
        tables.append(
            tuple(
                PatternTable.build(
                    word_ids, ends, np.repeat(item_indices, window_counts), length
                )
            )
        )
    return encoded.dictionary, items["item_id"].combine_chunks(), tables


def _search(
    texts: pa.Array, vocabulary: pa.Array, item_ids: pa.Array, tables: list[tuple]
) -> dict[str, object]:
    words = split_words(texts, NOT_ALPHANUMERIC)
    word_ids = (
        pc.index_in(words.values(), vocabulary).fill_null(-1).to_numpy() + 1
    ).astype(np.uint32)
    is_hit = np.zeros(len(words), bool)
    doc_item_pairs = [np.zeros(0, np.int64)]
    for table in map(PatternTable._make, tables):
        length, (ends, patterns) = table.patterns.shape[1], table.search(word_ids)
        doc_indices = np.searchsorted(words.bounds, ends) - 1
        within_doc = ends - length >= words.bounds[doc_indices]
        is_hit[ends[within_doc, None] + np.arange(-length, 0)] = True
        doc_indices, patterns = np.divmod(
            distinct((doc_indices << 32 | patterns)[within_doc]), 1 << 32
        )
        sizes = np.diff(table.firsts)[patterns]
        doc_item_pairs.append(
            np.repeat(doc_indices, sizes) << 32
            | table.items[concat_ranges(table.firsts[patterns], sizes)]
        )
    doc_indices, item_indices = np.divmod(
        distinct(np.concatenate(doc_item_pairs)), 1 << 32
    )
    hit_positions = np.flatnonzero(is_hit)
    bounds = np.searchsorted(hit_positions, words.bounds)
    return {
        "n_words": words.counts(),
        "_llm_hits": build_list_array(
            hit_positions - np.repeat(words.bounds[:-1], np.diff(bounds)), bounds
        ),
        "_llm_items": build_list_array(
            item_ids.take(item_indices),
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
        ),
    }


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the items into parts of about ``part_bytes`` of text. Returns at least one part, even if empty."""
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes().alias("text")
    ).distinct()
    num_parts = max(
        math.ceil(
            (items.agg(F.sum(F.length("text") + 16)).first()[0] or 0) / part_bytes
        ),
        1,
    )
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part)
        for part in range(num_parts)
    ]


def _search_benchmark_part(
    docs: DataFrame, part: DataFrame, window: int
) -> tuple[DataFrame, Broadcast]:
    broadcast_patterns = docs.sparkSession.sparkContext.broadcast(
        _compile_patterns(part.toArrow(), window)
    )
    schema = "n_words long, _llm_hits array<long>, _llm_items array<string>"
    return (
        with_text_columns(
            docs, lambda texts: _search(texts, *broadcast_patterns.value), schema
        ),
        broadcast_patterns,
    )


def _with_earlier_hits(
    docs: DataFrame, parts: list[DataFrame], window: int
) -> DataFrame:
    """Add ``hit_words`` and ``item_ids`` for the given parts. Each pass writes only its hits, keyed by text hash."""
    if not parts:
        return docs.withColumns({"hit_words": F.array(), "item_ids": F.array()})
    path = new_workspace(docs.sparkSession, "contamination")
    text_hash = F.unhex(F.sha2(to_utf8_bytes(), 256))
    for part in parts:
        search_results, broadcast_patterns = _search_benchmark_part(
            docs.select("text"), part, window
        )
        hits = search_results.filter("size(_llm_hits) > 0").select(
            text_hash.alias("_llm_key"), "_llm_hits", "_llm_items"
        )
        hits.write.parquet(path, mode="append")
        broadcast_patterns.destroy()
    column_map = {"hit_words": "_llm_hits", "item_ids": "_llm_items"}
    grouped_hits = (
        docs.sparkSession.read.schema(hits.schema).parquet(path).groupBy("_llm_key")
    )
    merged = checkpoint_df(
        grouped_hits.agg(
            *(
                F.flatten(F.collect_set(source_col)).alias(name)
                for name, source_col in column_map.items()
            )
        )
    )
    num_entries = (
        merged.agg(F.sum(F.size("hit_words") + F.size("item_ids"))).first()[0] or 0
    )
    joined = join_broadcast_or_salted(
        docs.drop(*column_map).withColumn("_llm_key", text_hash),
        merged,
        ["_llm_key"],
        "left",
        num_entries,
    )
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in column_map}
    ).drop("_llm_key")


@shields_columns
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 8 << 20
) -> DataFrame:
    """Annotate where each document's full text matches ``window`` consecutive words of a ``benchmark`` item.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Items shorter
    than the window must match in full, and items with no words never match. Adds these columns:

    - ``n_words``: the word count, which is 0 for null text.
    - ``hit_words``: the 0-based positions of the words covered by a match, in ascending order.
    - ``item_ids``: the distinct ids of the matched items, as sorted strings. Null ids are omitted.
    - ``contaminated``: whether any word is matched.

    Rows are checked independently, including duplicates, without a shuffle; empty input gives empty output. A
    benchmark larger than ``part_bytes`` is broadcast and searched part by part, and the hits are joined back once.
    Memory use is about 40 bytes per byte of a part, plus 10 per byte of the longest text.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    *earlier_parts, last_part = _split_benchmark(benchmark, part_bytes)
    search_results, _ = _search_benchmark_part(
        _with_earlier_hits(docs, earlier_parts, window), last_part, window
    )
    annotated = search_results.withColumns(
        {
            "hit_words": F.sort_array(F.array_union("hit_words", "_llm_hits")),
            "item_ids": F.sort_array(
                F.array_compact(F.array_union("item_ids", "_llm_items"))
            ),
        }
    )
    return annotated.drop("_llm_hits", "_llm_items").withColumn(
        "contaminated", F.size("hit_words") > 0
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving the input columns."""
    wrapped_docs = docs.select("text", F.struct("*").alias("_llm_document"))
    return (
        find_contamination(wrapped_docs, benchmark, window)
        .filter("NOT contaminated")
        .select("_llm_document.*")
    )
