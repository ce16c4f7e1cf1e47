"""Exact BM25 top-k search with block-max WAND (Ding and Suel, 2011) over a sharded inverted index.

Each shard is searched independently using corpus-wide document frequencies and mean document length,
so its scores are final and the per-shard top-k results merge exactly.

WAND scores a document only if its score upper bound reaches the current k-th best score. Here that check
is vectorized across queries instead of using one cursor per posting list. Every posting list has a
maximum impact, and the long lists, which hold most postings, also have one per block of documents.

Lists whose maxima sum to less than the threshold are non-essential: they cannot produce a hit on their
own and are not scanned. Candidates come only from the remaining, essential lists. A candidate becomes a
pivot if its block-max upper bound reaches the threshold, and non-essential lists are probed only for
pivots. When a large fraction of the documents are candidates, as for most queries with hundreds of words,
whole blocks are checked instead: a block without a pivot is skipped without reading its long lists.

Thresholds increase across blocks and shards. Shards are searched in waves of increasing size, and each
wave starts from the merged thresholds of the previous waves. Queries are packed into batches on the
executors and are never collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstrata.llm.batches import (
    cut,
    distinct,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
    rebatch,
    run_starts,
    to_utf8_bytes,
    with_text_columns,
)
from tripstrata.llm.frames import LARGE_ROW_OPTIONS, join_salted
from tripstrata.llm.words import NOT_ALPHANUMERIC, split_words
from tripstrata.operators.ordering import top_n_per_group
from tripstrata.sources.tables import create_empty_df
from tripstrata.sources.workspace import checkpoint_df

_ARRAY_COLUMNS = ("doc_ids", "lengths", "terms", "frequencies")
_SHARD_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<long>, frequencies array<int>, postings binary"
_HIT_SCHEMA = "query_id long, doc_id long, score double"
# Dtypes of the arrays in a query batch, which are serialized as binary columns.
_QUERY_BATCH_DTYPES = {
    "query_ids": "<i8",
    "bounds": "<i8",
    "codes": "<i4",
    "vocabulary": "<i8",
    "idf": "<f8",
}
_BLOCK_SIZE = 64
# A posting list is long if it contains more than this fraction of a shard's documents.
_LONG_POSTINGS_FRACTION = 1 / 24
# Queries are processed in groups of about this many (query, document) and (query, long list) pairs per shard.
_GROUP_CELLS = 1 << 20
# Scores are rounded before ranking so that floating-point summation order cannot break a tie.
_SCORE_DECIMALS = 6
_SCORE_TOLERANCE = 10.0**-_SCORE_DECIMALS
_LONG_SUM_THRESHOLD = 4096
# Non-essential short lists may use this fraction of the margin below the threshold; more would leave many pivots.
_NON_ESSENTIAL_FRACTION = 0.5
# When candidates exceed this fraction of a shard's documents, checking whole blocks is cheaper than checking each.
_CANDIDATE_FRACTION = 0.25


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. A term scores ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``.

    ``idf`` is ``ln(1 + (N - df + 0.5) / (df + 0.5))``, which is never negative.
    """

    k1: float = 1.2
    b: float = 0.75


def build_index_shard(doc_ids: np.ndarray, texts: pa.Array) -> dict[str, object]:
    """Build one index shard. ``postings`` holds local document ids in term order, then their term frequencies.

    Local ids are assigned by each document's highest document frequency, then by its length. This groups
    similar documents into blocks, which keeps block maxima low. Every posting list is sorted ascending.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
    terms = encoded.dictionary.to_numpy()
    term_order = np.argsort(terms)
    pairs = np.sort(
        np.argsort(term_order)[encoded.indices.to_numpy()] << 32 | words.owners()
    )
    pair_starts = np.flatnonzero(run_starts(pairs))
    term_idx = pairs[pair_starts] >> 32
    doc_idx = pairs[pair_starts] & 0xFFFFFFFF
    doc_freqs = np.bincount(term_idx, minlength=len(terms))
    max_doc_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_doc_freqs, doc_idx, doc_freqs[term_idx])
    doc_order = np.lexsort((-words.counts(), -max_doc_freqs))
    local_doc_ids = np.argsort(doc_order)[doc_idx]
    posting_order = np.argsort(term_idx << 32 | local_doc_ids)
    postings = np.concatenate(
        [
            local_doc_ids[posting_order],
            np.diff(pair_starts, append=len(pairs))[posting_order],
        ]
    )
    return {
        "doc_ids": doc_ids[doc_order],
        "lengths": words.counts()[doc_order],
        "terms": terms[term_order],
        "frequencies": doc_freqs.astype(np.int32),
        "postings": postings.astype("<u4").tobytes(),
    }


@dataclass(frozen=True)
class _Needs:
    """The terms of ``queries`` queries as parallel arrays: query index (ascending), term index and IDF weight."""

    queries: int
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __getitem__(self, selection: np.ndarray) -> "_Needs":
        return _Needs(
            self.queries,
            self.owners[selection],
            self.terms[selection],
            self.weights[selection],
        )

    def of_queries(self, mask: np.ndarray) -> "_Needs":
        """Return the terms of the queries selected by ``mask``, reindexing those queries from 0."""
        subset = self[mask[self.owners]]
        return _Needs(
            np.count_nonzero(mask),
            np.cumsum(mask)[subset.owners] - 1,
            subset.terms,
            subset.weights,
        )

    def per_query(self, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.owners, values, self.queries)

    def add_up(
        self, cells: np.ndarray, term_scores: np.ndarray, size: int
    ) -> np.ndarray:
        """Sum the partial scores from these terms into ``size`` accumulator cells."""
        if self.per_query().max(initial=0) <= _LONG_SUM_THRESHOLD:
            return np.bincount(cells, term_scores, size).astype(float, copy=False)
        # The high-order parts sum without rounding error, which keeps long sums accurate to the last decimal.
        high_parts = term_scores.astype(np.float32)
        return sum(
            (
                np.bincount(cells, parts, size)
                for parts in (high_parts, term_scores - high_parts)
            ),
            0.0,
        )


class IndexShard:
    """A searchable shard with precomputed BM25 impacts and long posting lists stored as dense blocks."""

    def __init__(
        self, shard_data: dict[str, object], mean_length: float, scoring: Bm25
    ):
        self.doc_ids = shard_data["doc_ids"]
        self.terms = shard_data["terms"]
        self.sizes = shard_data["frequencies"]
        self.docs, term_freqs = np.frombuffer(shard_data["postings"], "<u4").reshape(
            2, -1
        )
        length_norms = scoring.k1 * (
            1 - scoring.b + scoring.b * shard_data["lengths"] / mean_length
        )
        self.impacts = (
            term_freqs * (scoring.k1 + 1) / (term_freqs + length_norms[self.docs])
        )
        self.starts = sizes_to_offsets(self.sizes)
        self.list_maxima = np.maximum.reduceat(self.impacts, self.starts[:-1])
        long = np.flatnonzero(
            self.sizes
            > max(_LONG_POSTINGS_FRACTION * len(self.doc_ids), _BLOCK_SIZE / 4)
        )
        self.columns = np.full(len(self.terms), -1)
        self.columns[long] = np.arange(len(long))
        num_blocks = -(-len(self.doc_ids) // _BLOCK_SIZE)
        postings = concat_ranges(self.starts[long], self.sizes[long])
        matrix = np.zeros((num_blocks * _BLOCK_SIZE, len(long)))
        matrix[
            self.docs[postings], np.repeat(np.arange(len(long)), self.sizes[long])
        ] = self.impacts[postings]
        self.blocks = matrix.reshape(num_blocks, _BLOCK_SIZE, len(long))
        self.block_maxima = self.blocks.max(axis=1)
        self.doc_ids = np.resize(self.doc_ids, num_blocks * _BLOCK_SIZE)

    def ceilings(self, query_terms: _Needs) -> np.ndarray:
        """Return the upper bound on each query term's score contribution."""
        return query_terms.weights * self.list_maxima[query_terms.terms]

    def long_weights(self, query_terms: _Needs) -> np.ndarray:
        """Return a weight matrix with one row per query and one column per long posting list."""
        weights = np.zeros((query_terms.queries, self.blocks.shape[2]))
        long = query_terms[self.columns[query_terms.terms] >= 0]
        weights[long.owners, self.columns[long.terms]] = long.weights
        return weights

    def walk(self, query_terms: _Needs) -> tuple[np.ndarray, np.ndarray]:
        """Scan the posting lists, returning each posting's flat (query, document) index and partial score."""
        sizes = self.sizes[query_terms.terms]
        postings = concat_ranges(self.starts[query_terms.terms], sizes)
        cells = (
            np.repeat(query_terms.owners * len(self.doc_ids), sizes)
            + self.docs[postings]
        )
        return cells, np.repeat(query_terms.weights, sizes) * self.impacts[postings]

    @cached_property
    def _keys(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.terms)) << 32, self.sizes) | self.docs

    def seek(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Look up the impact of each (term, document) pair, or 0 if absent, without scanning the posting list."""
        impacts = np.zeros(len(terms))
        columns = self.columns[terms]
        long = np.flatnonzero(columns >= 0)
        short = np.flatnonzero(columns < 0)
        impacts[long] = self.blocks[
            (*np.divmod(docs[long], _BLOCK_SIZE), columns[long])
        ]
        lookup_keys = terms[short] << 32 | docs[short]
        positions = np.searchsorted(self._keys, lookup_keys) % len(self._keys)
        impacts[short] = self.impacts[positions] * (
            self._keys[positions] == lookup_keys
        )
        return impacts


class TopKCollector:
    """Collect the top-k documents for a batch of queries, subject to the per-query minimum scores in ``floors``.

    The terms of query ``q`` are ``vocabulary[codes[bounds[q]:bounds[q + 1]]]``.
    """

    def __init__(self, batch: dict[str, np.ndarray], floors: np.ndarray, k: int):
        self.batch = batch
        self.thresholds = np.maximum(floors, _SCORE_TOLERANCE)
        self.scores = np.zeros((len(floors), k))
        self.doc_ids = np.zeros((len(floors), k), np.int64)
        self.blocks_scored = self.blocks_skipped = self.postings_walked = 0

    def search(self, shard: IndexShard) -> None:
        if not len(shard.terms):
            return
        vocabulary = self.batch["vocabulary"]
        codes = self.batch["codes"]
        offsets = self.batch["bounds"]
        term_idx = np.searchsorted(shard.terms, vocabulary) % len(shard.terms)
        term_idx[shard.terms[term_idx] != vocabulary] = -1
        for group in cut(
            np.diff(offsets) + len(shard.doc_ids) + shard.blocks.shape[2], _GROUP_CELLS
        ):
            group_codes = codes[offsets[group.start] : offsets[group.stop]]
            count = group.stop - group.start
            matched = np.flatnonzero(term_idx[group_codes] >= 0)
            query_idx = np.repeat(
                np.arange(count), np.diff(offsets[group.start : group.stop + 1])
            )[matched]
            query_terms = _Needs(
                count,
                query_idx,
                term_idx[group_codes[matched]],
                self.batch["idf"][group_codes[matched]],
            )
            queries = np.arange(group.start, group.stop)
            upper_bounds = shard.ceilings(query_terms)
            is_active = (
                query_terms.per_query(upper_bounds)
                > self.thresholds[group] - _SCORE_TOLERANCE
            )
            is_long = shard.columns[query_terms.terms] >= 0
            margins = (
                self.thresholds[group]
                - _SCORE_TOLERANCE
                - query_terms.per_query(upper_bounds * is_long)
            )
            is_sparse = query_terms.per_query(
                shard.sizes[query_terms.terms] * ~is_long
            ) <= _CANDIDATE_FRACTION * len(shard.doc_ids)
            is_selective = is_sparse & (margins >= 0)
            num_scored = 0
            if (mask := is_active & is_selective).any():
                num_scored += self._score_pivots(
                    shard, queries[mask], query_terms.of_queries(mask), margins[mask]
                )
            if (mask := is_active & ~is_selective).any():
                num_scored += self._score_blocks(
                    shard, queries[mask], query_terms.of_queries(mask)
                )
            self.blocks_scored += num_scored
            self.blocks_skipped += count * len(shard.blocks) - num_scored

    @staticmethod
    def _must_walk(
        shard: IndexShard, query_terms: _Needs, margins: np.ndarray
    ) -> np.ndarray:
        """Flag the essential lists: all short lists except the longest that fit the margin left by the long lists."""
        is_short = shard.columns[query_terms.terms] < 0
        sizes = query_terms.per_query()
        longest_first = np.argsort(
            (query_terms.owners << 32) - shard.sizes[query_terms.terms]
        )
        cumulative_bounds = np.r_[
            0, np.cumsum((shard.ceilings(query_terms) * is_short)[longest_first])
        ]
        limits = (
            cumulative_bounds[sizes_to_offsets(sizes)[:-1]]
            + _NON_ESSENTIAL_FRACTION * margins
        )
        is_short[longest_first] &= cumulative_bounds[1:] >= np.repeat(limits, sizes)
        return is_short

    def _score_pivots(
        self,
        shard: IndexShard,
        queries: np.ndarray,
        query_terms: _Needs,
        margins: np.ndarray,
    ) -> int:
        """Score pivots for queries whose hits must be in a short list. Return the number of blocks with a pivot."""
        is_essential = self._must_walk(shard, query_terms, margins)
        non_essential, (cells, term_scores) = query_terms[~is_essential], shard.walk(
            query_terms[is_essential]
        )
        self.postings_walked += len(cells)
        cells, codes = np.unique(cells, return_inverse=True)
        scores = query_terms.add_up(codes, term_scores, len(cells))
        short = non_essential[shard.columns[non_essential.terms] < 0]
        min_scores = (
            self.thresholds[queries]
            - _SCORE_TOLERANCE
            - short.per_query(shard.ceilings(short))
        )
        min_scores = (
            min_scores[:, None] - shard.long_weights(query_terms) @ shard.block_maxima.T
        )
        is_pivot = scores >= min_scores.ravel()[cells // _BLOCK_SIZE]
        scores, (query_idx, docs) = scores[is_pivot], np.divmod(
            cells[is_pivot], len(shard.doc_ids)
        )
        sizes = non_essential.per_query()[query_idx]
        starts = sizes_to_offsets(non_essential.per_query())[query_idx]
        for chunk in cut(sizes, _GROUP_CELLS):
            probes = non_essential[concat_ranges(starts[chunk], sizes[chunk])]
            count = chunk.stop - chunk.start
            pivots = np.repeat(np.arange(count), sizes[chunk])
            scores[chunk] += query_terms.add_up(
                pivots,
                probes.weights * shard.seek(probes.terms, docs[chunk][pivots]),
                count,
            )
        self._offer_each(
            queries[query_idx], scores.round(_SCORE_DECIMALS), shard.doc_ids[docs]
        )
        return np.count_nonzero(run_starts(cells[is_pivot] // _BLOCK_SIZE))

    def _score_blocks(
        self, shard: IndexShard, queries: np.ndarray, query_terms: _Needs
    ) -> int:
        """Score whole blocks for queries with many candidates. Return the number of blocks scored."""
        cells, term_scores = shard.walk(
            query_terms[shard.columns[query_terms.terms] < 0]
        )
        self.postings_walked += len(cells)
        short_scores = query_terms.add_up(
            cells, term_scores, len(queries) * len(shard.doc_ids)
        ).reshape(len(queries), -1, _BLOCK_SIZE)
        weights, blocks, maxima, num_scored = (
            shard.long_weights(query_terms),
            shard.blocks,
            shard.block_maxima,
            0,
        )
        if (
            2 * len(used_columns := np.flatnonzero(weights.any(axis=0)))
            < weights.shape[1]
        ):
            weights, blocks, maxima = (
                array.take(used_columns, axis=-1) for array in (weights, blocks, maxima)
            )
        # A short document has few of its block's terms, so summing over its own terms often gives a tighter bound.
        long_bounds = np.minimum(
            weights @ maxima.T, (blocks @ weights.max(axis=0)).max(axis=1)
        )
        pivot_bounds = short_scores.max(axis=2) + long_bounds + _SCORE_TOLERANCE
        # float32 gives a final bound at half the cost. Inflate the weights to cover the worst-case rounding error.
        weights_f32 = (
            weights * (1 + (weights.shape[1] + 3) * np.finfo(np.float32).eps.item())
        ).astype(np.float32)
        for block, impacts in enumerate(blocks):
            active = np.flatnonzero(pivot_bounds[:, block] >= self.thresholds[queries])
            num_scored += len(active)
            if len(active) > _BLOCK_SIZE / 2:
                bounds = (
                    short_scores[active, block]
                    + weights_f32[active] @ impacts.astype(np.float32).T
                ).max(axis=1)
                active = active[
                    bounds + _SCORE_TOLERANCE >= self.thresholds[queries[active]]
                ]
            if len(active):
                scores = short_scores[active, block] + weights[active] @ impacts.T
                self._offer(
                    queries[active],
                    scores,
                    shard.doc_ids[block * _BLOCK_SIZE : (block + 1) * _BLOCK_SIZE],
                )
        return num_scored

    def _offer_each(
        self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Merge individually scored documents into the top-k results. A query may have any number of them."""
        eligible = np.flatnonzero(scores >= self.thresholds[queries])
        k = self.scores.shape[1]
        eligible = eligible[
            np.lexsort((doc_ids[eligible], -scores[eligible], queries[eligible]))
        ]
        unique_queries, starts, counts = np.unique(
            queries[eligible], return_index=True, return_counts=True
        )
        top_k = eligible[np.minimum(starts[:, None] + np.arange(k), len(eligible) - 1)]
        self._offer(
            unique_queries,
            scores[top_k] * (np.arange(k) < counts[:, None]),
            doc_ids[top_k],
        )

    def _offer(
        self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        eligible = np.flatnonzero(
            scores.max(axis=1).round(_SCORE_DECIMALS) >= self.thresholds[queries]
        )
        if len(eligible):
            queries = queries[eligible]
            ids = np.hstack(
                [
                    self.doc_ids[queries],
                    np.broadcast_to(doc_ids, scores.shape)[eligible],
                ]
            )
            scores = np.hstack(
                [self.scores[queries], scores[eligible].round(_SCORE_DECIMALS)]
            )
            top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
            self.scores[queries], self.doc_ids[queries] = (
                np.take_along_axis(arr, top_k, 1) for arr in (scores, ids)
            )
            self.thresholds[queries] = np.maximum(
                self.thresholds[queries], self.scores[queries, -1]
            )

    def hits(self) -> pa.RecordBatch:
        queries, ranks = np.nonzero(self.scores >= self.thresholds[:, None])
        return pa.record_batch(
            {
                "query_id": self.batch["query_ids"][queries],
                "doc_id": self.doc_ids[queries, ranks],
                "score": self.scores[queries, ranks],
            }
        )


def build_index(docs: DataFrame, path: str, shard_bytes: int = 8 << 20) -> None:
    """Write an inverted index to ``path`` in shards of about ``shard_bytes`` of text, without shuffling the text.

    Texts are indexed in full. Terms are runs of digits, letters and non-ASCII characters, with A to Z
    lowercased, stored as 64-bit hashes. A null or empty text is a document with no terms. Each row is a
    document, even with a duplicate id; rows with a null id are dropped, as results could not identify them.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, shard_bytes):
            shard = build_index_shard(batch["doc_id"].to_numpy(), batch["text"])
            arrays = {
                name: build_list_array(shard[name], [0, len(shard[name])])
                for name in _ARRAY_COLUMNS
            }
            yield pa.record_batch(arrays | {"postings": pa.array([shard["postings"]])})

    valid_docs = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes().alias("text")
    ).filter("doc_id IS NOT NULL")
    # The first wave covers 1/64 of the shards, and the first two together cover 1/8.
    bucket = F.pmod(F.xxhash64("doc_ids"), F.lit(64))
    shards = valid_docs.mapInArrow(index_partition, _SHARD_SCHEMA)
    shards = shards.withColumn(
        "wave", F.when(bucket < 1, 0).when(bucket < 8, 1).otherwise(2)
    )
    shards.write.options(**LARGE_ROW_OPTIONS).partitionBy("wave").parquet(
        f"{path}/shards"
    )
    doc_freqs = _read_shards(docs.sparkSession, path).selectExpr(
        "inline(arrays_zip(terms, frequencies)) AS (term, docs)"
    )
    doc_freqs.groupBy("term").agg(F.sum("docs").alias("docs")).write.parquet(
        f"{path}/terms"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, wave int").parquet(f"{path}/shards")


def _extract_query_terms(texts: pa.Array) -> dict[str, pa.Array]:
    words = split_words(texts, NOT_ALPHANUMERIC)
    hashes = words.hashes().view(np.int64)
    term_sets = [
        distinct(hashes[start:end])
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    return {
        "terms": build_list_array(
            np.concatenate(term_sets), sizes_to_offsets([*map(len, term_sets)])
        )
    }


def _pack_query_batch(asked: pa.Table) -> pa.Table:
    """Serialize a size-bounded query batch, given as one row per query term, into a single row."""
    asked = asked.sort_by([("query_id", "ascending"), ("term", "ascending")])
    query_ids = asked["query_id"].to_numpy()
    starts = np.flatnonzero(run_starts(query_ids))
    vocabulary, first_idx, codes = np.unique(
        asked["term"].to_numpy(), return_index=True, return_inverse=True
    )
    arrays = (
        query_ids[starts],
        np.r_[starts, len(query_ids)],
        codes,
        vocabulary,
        asked["idf"].to_numpy()[first_idx],
    )
    packed = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(_QUERY_BATCH_DTYPES.items(), arrays)
    }
    return pa.table({"batch": asked["batch"][:1], **packed})


def _search_wave(
    batches: DataFrame, shards: DataFrame, k: int, mean_length: float, scoring: Bm25
) -> DataFrame:
    """Return hits scoring at least their ``floors``. Each task runs one query batch on some unshuffled shards."""

    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            dict(zip(chunk.schema.names, row))
            for chunk in record_batches
            for row in zip(*chunk.columns)
        )
        for _, batch_rows in groupby(rows, lambda row: row["batch"].as_py()):
            collector = None
            for row in batch_rows:
                if collector is None:
                    batch = {
                        name: np.frombuffer(row[name].as_py(), dtype)
                        for name, dtype in _QUERY_BATCH_DTYPES.items()
                    }
                    floors, (query_ids, scores) = (
                        np.zeros(len(batch["query_ids"])),
                        row["floors"].values.flatten(),
                    )
                    floors[np.searchsorted(batch["query_ids"], query_ids)] = scores
                    collector = TopKCollector(batch, floors, k)
                arrays = {name: row[name].values.to_numpy() for name in _ARRAY_COLUMNS}
                collector.search(
                    IndexShard(
                        arrays | {"postings": row["postings"].as_buffer()},
                        mean_length,
                        scoring,
                    )
                )
            yield collector.hits()

    return (
        batches.hint("shuffle_replicate_nl")
        .join(shards)
        .mapInArrow(search_partition, _HIT_SCHEMA)
    )


def search_index(
    queries: DataFrame,
    path: str,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    batch_terms: int = 2_000_000,
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` must have ``query_id`` and ``text`` columns. Each distinct term in the full query counts
    once. Scores are rounded to six decimals, and ties go to the smaller ``doc_id``. A hit must share a
    term with the query, so a null or empty query has no hits. Rows with the same id are merged into one
    query; rows with a null id are ignored. The result is empty if there are no queries or no documents.
    Batches of about ``batch_terms`` terms run in parallel, each making one pass over the index.
    """
    if k < 1:
        raise ValueError("At least one hit must be asked for.")
    spark = queries.sparkSession
    shards = _read_shards(spark, path)
    word_count = F.sum(
        F.aggregate("lengths", F.lit(0).cast("long"), lambda acc, length: acc + length)
    )
    wave_stats = sorted(
        shards.groupBy("wave").agg(F.sum(F.size("doc_ids")), word_count).collect()
    )
    num_docs, num_words = (sum(row[column] for row in wave_stats) for column in (1, 2))
    waves = [
        shards.filter(F.col("wave") == wave).drop("wave") for wave, _, _ in wave_stats
    ]

    valid_queries = queries.select(F.col("query_id").cast("long"), "text").filter(
        "query_id IS NOT NULL"
    )
    by_query = with_text_columns(
        valid_queries, _extract_query_terms, "terms array<long>"
    ).groupBy("query_id")
    terms = F.array_distinct(F.flatten(F.collect_set("terms")))
    tokenized = checkpoint_df(
        by_query.agg(terms.alias("terms")).filter("size(terms) > 0")
    )
    num_batches = (
        math.ceil(
            (tokenized.agg(F.sum(F.size("terms") + k)).first()[0] or 0) / batch_terms
        )
        if num_words
        else 0
    )
    top_hits = create_empty_df(
        spark, StructType.fromDDL(f"{_HIT_SCHEMA}, row_rank int")
    )
    if num_batches:
        batch_id = (
            F.pmod(F.xxhash64("query_id"), F.lit(num_batches))
            .cast("int")
            .alias("batch")
        )
        doc_freqs = spark.read.schema("term long, docs long").parquet(f"{path}/terms")
        query_terms = tokenized.select(
            batch_id, "query_id", F.explode("terms").alias("term")
        )
        idf = F.log1p((num_docs - F.col("docs") + 0.5) / (F.col("docs") + 0.5)).alias(
            "idf"
        )
        weights = doc_freqs.join(query_terms.select("term").distinct(), "term").select(
            "term", idf
        )
        schema = ", ".join(
            ["batch int", *(f"{name} binary" for name in _QUERY_BATCH_DTYPES)]
        )
        batches = checkpoint_df(
            join_salted(query_terms, weights, "term")
            .groupBy("batch")
            .applyInArrow(_pack_query_batch, schema)
        )
        for shards in waves:
            kth_hits = top_hits.filter(F.col("row_rank") == k).groupBy(batch_id)
            floors = kth_hits.agg(
                F.collect_list(F.struct("query_id", "score")).alias("floors")
            )
            with_floors = batches.join(floors, "batch", "left").withColumn(
                "floors", F.coalesce("floors", F.array())
            )
            hits = _search_wave(
                checkpoint_df(with_floors.repartitionById(num_batches, "batch")),
                shards,
                k,
                num_words / num_docs,
                scoring,
            )
            candidates = hits.union(top_hits.drop("row_rank"))
            top_hits = checkpoint_df(
                top_n_per_group(
                    candidates, ["query_id"], [F.desc("score"), "doc_id"], k
                )
            )
    return top_hits.select(
        "query_id", F.col("row_rank").alias("rank"), "doc_id", "score"
    )
