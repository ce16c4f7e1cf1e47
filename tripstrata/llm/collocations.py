"""Frequent phrase and collocation mining using multikey quicksort of suffixes (Bentley and Sedgewick, 1997).

Every word starts a suffix, truncated at the end of its text segment or at the maximum phrase length.
Suffixes are hash-partitioned into buckets by their first word, so a bucket holds all occurrences of its
phrases. Within a bucket, suffix pointers are repeatedly partitioned three ways around a pivot word. The
suffixes in an equal-key partition share a phrase whose count is the partition's size, and are then sorted
by the next word. Partitions too small to contain a frequent phrase are pruned without sorting.

To handle skew, a hot prefix is extended one word at a time until it no longer overloads a bucket. Its own
count is summed across buckets, so it is never pruned locally. Duplicate suffixes are pre-aggregated
before the shuffle, which reduces heavily repeated text to a few weighted entries. Hashes are only used to
assign buckets: phrases are compared by their words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import (
    build_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    rebatch,
    run_starts,
    to_utf8_bytes,
)
from tripstrata.llm.frames import join_salted, store
from tripstrata.llm.language import UNDETERMINED
from tripstrata.llm.words import TokenizedTexts, mix64
from tripstrata.operators.ordering import top_n_per_group
from tripstrata.settings import get_parallelism

# Phrases never span these delimiters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
# A phrase whose parts occur nowhere else scores half of this value.
SCORE_SCALE = 2_000_000

_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t" + PHRASE_DELIMITERS, b" " + b"\n" * len(PHRASE_DELIMITERS)
).lower()
# A shuffled suffix entry: its length in words, the length of its hot prefix, and its occurrence count.
_ENTRY_DTYPE = np.dtype([("size", "u1"), ("crowded", "u1"), ("weight", "<u4")])
_SUFFIX_BUCKET_SCHEMA = "bucket long, lang string, entries binary, words binary"
_PHRASE_COUNT_SCHEMA = "lang string, phrase binary, n_words int, count long"
_MAX_PHRASE_WORDS = 20
_BATCH_BYTES = 4 << 20
_BUCKETS_PER_TASK, _MOST_TASKS = 4, 1 << 18
# A prefix is hot if it would fill this fraction of a bucket and was sampled often enough for a reliable estimate.
_CROWDED_SHARE = 1 / 4
_FEWEST_SIGHTINGS = 8
_MOST_CROWDED = 1 << 21
# Hot prefixes are estimated from a quarter of the suffixes in 1% of the texts, or in 1 MiB of them if that is more.
_THINNING = 4
_SAMPLE_SHARE = 0.01
_LEAST_SAMPLE_BYTES = 1 << 20


def find_equal_key_partitions(
    keys: np.ndarray, weights: np.ndarray, sizes: np.ndarray, min_weight: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized three-way quicksort over consecutive partitions of the given ``sizes``.

    Returns the concatenated key indices of the equal-key partitions with a total weight of at least
    ``min_weight``, and the sizes of those partitions. Partitions below the threshold are pruned immediately.
    """
    rng = np.random.default_rng(0)
    indices = np.arange(len(keys))
    results = [(indices[:0], sizes[:0])]

    def filter_by_weight(
        mask: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        selected = np.flatnonzero(mask)
        partition_sizes = np.diff(np.searchsorted(selected, bounds))
        partition_sizes = partition_sizes[partition_sizes > 0]
        is_frequent = (
            np.add.reduceat(weights[selected], sizes_to_offsets(partition_sizes)[:-1])
            >= min_weight
        )
        return (
            selected[np.repeat(is_frequent, partition_sizes)],
            partition_sizes[is_frequent],
        )

    sizes = sizes[sizes > 0]
    while len(sizes):
        bounds = sizes_to_offsets(sizes)
        pivots = np.repeat(keys[bounds[:-1] + rng.integers(sizes)], sizes)
        less, equal, greater = (
            filter_by_weight(mask, bounds)
            for mask in (keys < pivots, keys == pivots, keys > pivots)
        )
        results.append((indices[equal[0]], equal[1]))
        unsorted, sizes = map(np.concatenate, zip(less, greater))
        keys, weights, indices = keys[unsorted], weights[unsorted], indices[unsorted]
    return tuple(map(np.concatenate, zip(*results)))


def _split_with_trailing_space(data: bytes) -> pa.Array:
    """Split text in which every word is followed by one space, keeping each word's trailing space."""
    return build_binary_array(
        data, np.r_[0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1]
    )


def _hash_values(values: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(values)
    return TokenizedTexts(
        data + b" ", offsets[:-1], offsets[1:], np.array([0, len(values)])
    ).hashes()


@dataclass(frozen=True)
class _Suffixes:
    """Suffix ``s`` has ``sizes[s]`` words. ``columns[d][s]`` is the ``lexicon`` index of its word ``d``, or -1."""

    lexicon: pa.Array
    columns: list[np.ndarray]
    sizes: np.ndarray
    languages: pa.Array
    language_codes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, max_words: int) -> "_Suffixes":
        """Build the suffixes of a batch of texts. Each text must end with a phrase delimiter."""
        data, offsets = flatten_bytes(batch["text"])
        normalized = np.frombuffer(data.translate(_NORMALIZATION_TABLE), np.uint8)
        is_delimiter = normalized == ord("\n")
        is_whitespace = is_delimiter | (normalized == ord(" "))
        keep_mask = ~(is_whitespace & np.r_[True, is_whitespace[:-1]])
        word_ends = np.flatnonzero(keep_mask & is_whitespace)
        segment_ends = np.searchsorted(word_ends, np.flatnonzero(is_delimiter), "right")
        sizes = np.minimum(
            np.repeat(segment_ends, np.diff(segment_ends, prepend=0))
            - np.arange(len(word_ends)),
            max_words,
        )
        words = _split_with_trailing_space(
            normalized[keep_mask].tobytes().replace(b"\n", b" ")
        ).dictionary_encode()
        columns = [
            np.where(sizes > depth, np.roll(words.indices.to_numpy(), -depth), -1)
            for depth in range(max_words)
        ]
        languages = batch["lang"].dictionary_encode()
        codes = np.repeat(
            languages.indices.to_numpy().astype(np.int64),
            np.diff(np.searchsorted(word_ends, offsets)),
        )
        return cls(words.dictionary, columns, sizes, languages.dictionary, codes)

    def beginnings(self) -> Iterator[np.ndarray]:
        """Yield the hashes of every suffix's language and prefix, for each prefix length starting at one word."""
        hashes = _hash_values(self.languages)[self.language_codes]
        word_hashes = np.r_[_hash_values(self.lexicon), np.uint64(0)]
        for column in self.columns:
            yield (hashes := mix64(hashes * np.uint64(31) + word_hashes[column]))

    def routes(
        self, hot_prefixes: pa.Array, salt: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shuffle key (the hash of its shortest non-hot prefix) and its hot prefix length."""
        shuffle_keys = np.zeros(len(self.sizes), np.uint64)
        hot_lengths = np.zeros(len(self.sizes), np.uint8)
        pending = np.arange(len(self.sizes))
        for hashes in self.beginnings():
            shuffle_keys[pending] = hashes[pending]
            pending = pending[
                pc.is_in(shuffle_keys[pending], hot_prefixes).to_numpy(
                    zero_copy_only=False
                )
            ]
            hot_lengths[pending] += 1
        shuffle_keys[pending] += np.uint64(salt)
        return shuffle_keys, hot_lengths

    def routed(
        self, num_buckets: int, hot_prefixes: pa.Array, salt: int
    ) -> pa.RecordBatch:
        """Pack the suffixes into one row per bucket and language, merging duplicates into weighted entries."""
        shuffle_keys, hot_lengths = self.routes(hot_prefixes, salt)
        targets = pa.array(
            self.language_codes * num_buckets
            + (shuffle_keys % np.uint64(num_buckets)).view(np.int64)
        )
        targets = targets.dictionary_encode()
        row_ids = targets.indices.to_numpy()
        # Sort on a few bits of each word to group duplicate suffixes, and similar ones for better compression.
        sort_keys = row_ids.astype(np.int64)
        bits = (63 - len(targets.dictionary).bit_length()) // len(self.columns)
        for column in self.columns:
            sort_keys = sort_keys << bits | column & (1 << min(bits, 31)) - 1
        order = np.argsort(sort_keys)
        group_starts = np.flatnonzero(
            np.logical_or.reduce(
                [run_starts(column[order]) for column in (row_ids, *self.columns)]
            )
        )
        deduplicated = order[group_starts]
        entries = np.empty(len(group_starts), _ENTRY_DTYPE)
        sizes = entries["size"] = self.sizes[deduplicated]
        entries["crowded"], entries["weight"] = hot_lengths[deduplicated], np.diff(
            group_starts, append=len(order)
        )
        words, offsets = flatten_bytes(
            self.lexicon.take(self.columns[0][concat_ranges(deduplicated, sizes)])
        )
        bounds = sizes_to_offsets(np.bincount(row_ids[deduplicated]))
        language, bucket = np.divmod(targets.dictionary.to_numpy(), num_buckets)
        return pa.record_batch(
            {
                "bucket": bucket,
                "lang": self.languages.take(language),
                "entries": build_binary_array(
                    entries.tobytes(), bounds * _ENTRY_DTYPE.itemsize
                ).cast(pa.binary()),
                "words": build_binary_array(
                    words, offsets[sizes_to_offsets(sizes)[bounds]]
                ).cast(pa.binary()),
            }
        )


def _count_bucket_phrases(bucket: pa.Table, max_words: int, min_count: int) -> pa.Table:
    """Count a bucket's frequent phrases, including partial counts for hot prefixes and the empty phrase."""
    bucket = bucket.sort_by("lang").combine_chunks().to_batches()[0]
    packed, offsets = flatten_bytes(bucket["entries"])
    entries = np.frombuffer(packed, _ENTRY_DTYPE)
    words = _split_with_trailing_space(flatten_bytes(bucket["words"])[0])
    sizes = entries["size"].copy()
    hot_lengths = entries["crowded"].copy()
    weights = entries["weight"].astype(np.int64)
    pointers = sizes_to_offsets(sizes)
    row_starts = offsets // _ENTRY_DTYPE.itemsize

    def build_count_batch(
        suffixes: np.ndarray, partition_sizes: np.ndarray, length: int
    ) -> pa.RecordBatch:
        starts = sizes_to_offsets(partition_sizes)[:-1]
        text, ends = flatten_bytes(
            words.take(
                concat_ranges(
                    pointers[suffixes[starts]], np.full(len(partition_sizes), length)
                )
            )
        )
        return pa.record_batch(
            {
                "lang": bucket["lang"].take(
                    np.searchsorted(row_starts, suffixes[starts], "right") - 1
                ),
                "phrase": build_binary_array(
                    text, ends[np.arange(len(partition_sizes) + 1) * length]
                ).cast(pa.binary()),
                "n_words": np.full(len(partition_sizes), length, np.int32),
                "count": np.add.reduceat(weights[suffixes], starts),
            }
        )

    language_starts = row_starts[:-1][
        run_starts(bucket["lang"].dictionary_encode().indices.to_numpy())
    ]
    suffixes, partition_sizes = np.arange(len(entries)), np.diff(
        language_starts, append=len(entries)
    )
    count_batches = [build_count_batch(suffixes, partition_sizes, 0)]
    for depth in range(max_words):
        active = np.flatnonzero(sizes[suffixes] > depth)
        suffixes, partition_sizes = suffixes[active], np.diff(
            np.searchsorted(active, sizes_to_offsets(partition_sizes))
        )
        keys = (
            words.take(pointers[suffixes] + depth)
            .dictionary_encode()
            .indices.to_numpy()
        )
        support = np.where(hot_lengths[suffixes] > depth, min_count, weights[suffixes])
        order, partition_sizes = find_equal_key_partitions(
            keys, support, partition_sizes, min_count
        )
        suffixes = suffixes[order]
        count_batches.append(build_count_batch(suffixes, partition_sizes, depth + 1))
    return pa.Table.from_batches(count_batches)


def _find_hot_prefixes(
    texts: DataFrame, max_words: int, num_buckets: int, total_bytes: int
) -> pa.Array:
    """Return the hashes of hot prefixes, estimated from a sample. They affect load balancing, never the counts."""

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in rebatch(batches, _BATCH_BYTES):
            suffixes = _Suffixes.of(batch, max_words)
            is_sampled = rng.integers(_THINNING, size=len(suffixes.sizes)) == 0
            for hashes in suffixes.beginnings():
                prefixes, counts = np.unique(
                    hashes[is_sampled].view(np.int64), return_counts=True
                )
                yield pa.record_batch({"beginning": prefixes, "count": counts})

    sample = texts.sample(
        min(max(_SAMPLE_SHARE, _LEAST_SAMPLE_BYTES / max(total_bytes, 1)), 1.0), seed=0
    )
    partial_counts = store(
        sample.mapInArrow(count_prefixes, "beginning long, count long"), "beginnings"
    )
    num_sampled = (partial_counts.agg(F.sum("count")).first()[0] or 0) / max_words
    prefix_counts = partial_counts.groupBy("beginning").agg(
        F.sum("count").alias("count")
    )
    frequent = prefix_counts.filter(
        F.col("count")
        >= max(_CROWDED_SHARE * num_sampled / num_buckets, _FEWEST_SIGHTINGS)
    )
    max_prefixes = min(int(max_words * num_buckets / _CROWDED_SHARE), _MOST_CROWDED)
    return pa.array(
        frequent.orderBy(F.desc("count"))
        .limit(max_prefixes)
        .toArrow()["beginning"]
        .to_numpy()
        .view(np.uint64)
    )


def partition_suffixes(docs: DataFrame, max_words: int, bucket_bytes: int) -> DataFrame:
    """Partition all suffixes by ``bucket``, with each bucket covering at most about ``bucket_bytes`` of text."""
    spark = docs.sparkSession
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    texts = docs.select(
        language.alias("lang"), F.concat(to_utf8_bytes(), F.lit(b"\n")).alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        _BUCKETS_PER_TASK * get_parallelism(spark),
    )
    hot_prefixes = spark.sparkContext.broadcast(
        _find_hot_prefixes(texts, max_words, num_buckets, total_bytes)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _BATCH_BYTES):
            suffixes = _Suffixes.of(batch, max_words)
            if len(suffixes.sizes):
                yield suffixes.routed(
                    num_buckets, hot_prefixes.value, TaskContext.get().partitionId()
                )

    return texts.mapInArrow(assign_buckets, _SUFFIX_BUCKET_SCHEMA).repartition(
        min(num_buckets // _BUCKETS_PER_TASK, _MOST_TASKS), "bucket"
    )


def count_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    bucket_bytes: int = 3 << 20,
) -> DataFrame:
    """Count, per ``lang``, every ``phrase`` of up to ``max_words`` words that occurs at least ``min_count`` times.

    The other columns are ``n_words`` and the exact ``count``, including overlaps. The empty phrase
    holds the total word count of its language. ASCII letters are lowercased, and texts are split into
    segments at ``PHRASE_DELIMITERS``, then into words at spaces and tabs.

    A null language becomes ``und``, null text is treated as empty, and duplicate rows are each counted. No other
    column is read, and empty input gives empty output. A task needs about 20 bytes per byte of its longest text.
    """
    if not 1 <= max_words <= _MAX_PHRASE_WORDS or min_count < 1:
        raise ValueError(
            f"Phrases have 1 to {_MAX_PHRASE_WORDS} words and occur at least once."
        )

    def count_bucket(bucket: pa.Table) -> pa.Table:
        return _count_bucket_phrases(bucket, max_words, min_count)

    partial_counts = (
        partition_suffixes(docs, max_words, bucket_bytes)
        .groupBy("bucket")
        .applyInArrow(count_bucket, _PHRASE_COUNT_SCHEMA)
    )
    phrase = F.rtrim(F.col("phrase").cast("string")).alias("phrase")
    counts = partial_counts.groupBy("lang", phrase, "n_words").agg(
        F.sum("count").alias("count")
    )
    return store(counts.filter(F.col("count") >= min_count), "phrases")


def rank_collocations(
    phrases: DataFrame, top_n: int = 2000, coverage_percent: int = 80
) -> DataFrame:
    """Return each language's ``top_n`` multi-word phrases from ``count_phrases``, ranked by association strength.

    The columns are ``lang``, the 1-based ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of
    the two parts at its lowest-scoring split, the language's word count ``n``, and ``score``: that split's Dice
    coefficient in millionths, rounded down. If splits tie, the first is used. A phrase is excluded
    if a longer frequent phrase containing it has at least ``coverage_percent`` of its count. Score ties
    are broken by descending count, then by UTF-8 byte order.
    """
    keys = ["lang", "phrase"]
    candidates = phrases.filter("n_words >= 2").withColumnRenamed("count", "a")
    # Checking one-word extensions is enough: each is at least as frequent as any longer phrase containing it.
    subphrases_sql = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
    subphrase = F.expr(f"explode(array({subphrases_sql}))")
    extensions = candidates.filter("n_words > 2").select(
        "lang", subphrase.alias("phrase"), "a"
    )
    max_extension_counts = extensions.groupBy(*keys).agg(
        F.max("a").cast("decimal(20, 0)").alias("longer")
    )
    not_subsumed = f"longer IS NULL OR 100 * longer < {coverage_percent:d} * CAST(a AS decimal(20, 0))"
    splits = candidates.join(max_extension_counts, keys, "left").filter(not_subsumed)
    splits = splits.selectExpr(
        *keys, "a", "n_words", "explode(sequence(1, n_words - 1)) AS k"
    )
    for count_col, index_sql in (("l", "k"), ("r", "k - n_words")):
        part_counts = phrases.selectExpr(
            "lang", "phrase AS part", f"count AS {count_col}"
        )
        split_parts = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {index_sql})")
        )
        splits = join_salted(split_parts, part_counts, ["lang", "part"]).drop("part")
    score = F.expr(
        f"CAST(a AS decimal(20, 0)) * {SCORE_SCALE} DIV (CAST(l AS decimal(20, 0)) + r)"
    ).alias("score")
    weakest_splits = splits.groupBy(*keys, "a").agg(
        F.min(F.struct(score, "k", "l", "r")).alias("cut")
    )
    top_phrases = top_n_per_group(
        weakest_splits.select(*keys, "a", "cut.*"),
        ["lang"],
        [F.desc("score"), F.desc("a"), "phrase"],
        top_n,
    )
    totals = phrases.filter("n_words = 0").selectExpr("lang", "count AS n")
    ranked = top_phrases.join(totals, "lang").withColumn(
        "rank", F.col("row_rank").cast("long")
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
