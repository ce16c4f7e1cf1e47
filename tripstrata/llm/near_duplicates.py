"""Near-duplicate detection with min-max hashing (Ji et al., 2013).

A signature stores a document's minimum and maximum shingle under each random permutation. Each value
matches between two documents with probability equal to their Jaccard similarity, so a signature needs
half as many permutations as plain MinHash. The two samples are negatively correlated, which reduces
variance. Documents that match on an entire band of the signature share an LSH bucket.

Buckets can be very large, so their full set of pairs is never materialized:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each bucket member is compared with the bucket's minimum node. This resolves groups of near-duplicates.
3. Some buckets still span several connected components, mostly because of shared boilerplate.
   These are resolved exactly with prefix and positional filtering (Xiao et al., 2008): two similar
   sets must share one of their rarest shingles, and boilerplate is not rare.
4. In texts generated from one template, even the rarest shingles are common. The remaining candidates
   are compared in bounded tiles, which return only links between components (see ``tiles``).

Every link is verified against the full shingle sets, with each shingle stored as a 64-bit hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.llm.batches import (
    distinct,
    build_list_array,
    sizes_to_offsets,
    with_text_columns,
)
from tripstrata.llm.components import find_component_roots, with_component
from tripstrata.llm.frames import (
    join_broadcast_or_salted,
    join_with_hot_keys,
    join_salted,
    compute_hot_key_salts,
    store,
)
from tripstrata.llm.tiles import find_links_by_tiles
from tripstrata.llm.words import WHITESPACE, mix64, split_words
from tripstrata.sources.workspace import checkpoint_df


@dataclass(frozen=True)
class MinMaxHashing:
    """Min-max hashing over ``shingle_words``-word shingles.

    Texts are linked if their Jaccard similarity is at least ``percent`` percent. Each group of
    ``band_rows`` permutations produces one band of minima and one of maxima. A pair with similarity
    ``s`` shares no bucket with probability about ``(1 - s ** band_rows) ** bands``. With the defaults,
    this false negative rate is one in four million at the threshold and one in a billion at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    permutations: int = 80
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.permutations % self.band_rows
        ):
            raise ValueError(
                "Shingles need a word, percent is 1 to 100, and bands must divide the permutations."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text with too few words is one shingle."""
        words = split_words(texts, WHITESPACE)
        word_hashes = words.hashes()
        shingle_size = self.shingle_words
        remaining_words = np.repeat(words.bounds[1:], words.counts()) - np.arange(
            len(words)
        )
        shingles = word_hashes.copy()
        for offset, multiplier in enumerate(
            mix64(np.arange(1, shingle_size, dtype=np.uint64)) | 1, 1
        ):
            shingles[:-offset] += (
                word_hashes[offset:] * multiplier * (remaining_words[:-offset] > offset)
            )
        shingles, word_counts = mix64(shingles), words.counts()
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        return [
            distinct(shingles[start : start + count])
            for start, count in zip(words.bounds, shingle_counts)
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set: its per-permutation minima, then its maxima. Sets must be non-empty."""
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = sizes_to_offsets([*map(len, shingle_sets)])[:-1]
        coefficients = mix64(
            np.arange(1, 2 * self.permutations + 1, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        extrema = np.empty((2, self.permutations, len(shingle_sets)), np.uint32)
        permuted = np.empty_like(values)
        for i, (multiplier, shift) in enumerate(
            coefficients.astype(np.uint32).reshape(-1, 2)
        ):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += shift
            np.minimum.reduceat(permuted, starts, out=extrema[0, i])
            np.maximum.reduceat(permuted, starts, out=extrema[1, i])
        return extrema.reshape(-1, len(shingle_sets)).T

    def profile(self, texts: pa.Array) -> dict[str, object]:
        """Compute each text's shingle count, shingle set fingerprint and one LSH bucket per band."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([*map(len, shingle_sets)])
        num_bands = 2 * self.permutations // self.band_rows
        buckets = np.tile(
            mix64(np.arange(num_bands, dtype=np.uint64)), (np.count_nonzero(sizes), 1)
        )
        if len(buckets):
            signatures = self.signatures(
                [shingles for shingles in shingle_sets if len(shingles)]
            )
            for row in range(self.band_rows):
                buckets = mix64(buckets ^ signatures[:, row :: self.band_rows])
        return {
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "buckets": build_list_array(
                buckets.ravel().view(np.int64),
                sizes_to_offsets((sizes > 0) * num_bands),
            ),
        }

    def list_shingles(self, texts: pa.Array) -> dict[str, pa.Array]:
        shingle_sets = self.shingle_sets(texts)
        return {
            "shingles": build_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                sizes_to_offsets([*map(len, shingle_sets)]),
            )
        }


@dataclass(frozen=True)
class _LinkSearch:
    """Context for one link search. Intermediate tables are capped at the corpus partition count, ``pieces``."""

    method: MinMaxHashing
    pieces: int

    def keep(self, df: DataFrame) -> DataFrame:
        return checkpoint_df(df.coalesce(self.pieces))

    def only(self, df: DataFrame, nodes_df: DataFrame) -> DataFrame:
        """Semi-join on ``node``, broadcasting the node list when it is small to avoid shuffling wide rows."""
        node_ids_df = self.keep(nodes_df.select("node").distinct())
        return join_broadcast_or_salted(
            df, node_ids_df, ["node"], "left_semi", node_ids_df.count()
        )

    def confirm(self, pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Return links for the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold.

        ``other`` can be a hot key: the first node of a large near-duplicate group may appear in most pairs.
        """
        pairs_df = pairs_df.select("node", "other").filter("node != other")
        other_sets_df = sets_df.selectExpr("node AS other", "shingles AS theirs")
        joined_df = join_with_hot_keys(
            pairs_df.distinct(),
            other_sets_df,
            "other",
            "node",
            compute_hot_key_salts(pairs_df, "other"),
        ).join(sets_df, "node")
        intersection_size = F.size(F.array_intersect("shingles", "theirs"))
        total_size = F.size("shingles") + F.size("theirs")
        is_similar = (
            intersection_size.cast("long") * (100 + self.method.percent)
            >= total_size.cast("long") * self.method.percent
        )
        links_df = joined_df.filter(is_similar).selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS root"
        )
        return self.keep(links_df)


def _merge_components(roots_df: DataFrame, links_df: DataFrame) -> DataFrame:
    return (
        find_component_roots(roots_df.union(links_df)) if links_df.count() else roots_df
    )


def _filter_cross_component_groups(members_df: DataFrame, group_col: str) -> DataFrame:
    """Return the members of groups that span more than one component."""
    groups_df = members_df.groupBy(group_col).agg(
        (F.min("component") != F.max("component")).alias("split")
    )
    return join_salted(members_df, groups_df.filter("split").drop("split"), group_col)


def _prefix_filter_shingles(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one a ``node`` shares with a similar set.

    Any further overlap must then come from more frequent shingles. ``reach`` is the largest candidate
    set ``size`` for which that overlap can still meet the threshold.
    """
    sized_sets_df = sets_df.selectExpr(
        "node", "xxhash64(shingles) AS set", "size(shingles) AS size", "shingles"
    )
    exploded_df = sized_sets_df.select(
        "node", "set", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles_df = exploded_df.groupBy("shingle").count().filter("count > 1")
    frequency_rank = F.row_number().over(
        Window.partitionBy("node", "set").orderBy(F.desc("count"), "shingle")
    )
    ranked_df = join_salted(exploded_df, shared_shingles_df, "shingle").withColumn(
        "rest", frequency_rank.cast("long")
    )
    entries_df = ranked_df.selectExpr(
        "shingle",
        "node",
        "size",
        f"rest * {100 + threshold_pct} DIV {threshold_pct} - size AS reach",
    )
    return entries_df.filter(f"reach * 100 >= bigint(size) * {threshold_pct}")


def _add_cross_component_links(
    search: _LinkSearch, sets_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Merge all components connected by a link within ``sets_df`` and return the updated roots."""
    prefix_df = search.keep(
        with_component(
            _prefix_filter_shingles(sets_df, search.method.percent), roots_df
        )
    )
    candidate_filter = (
        "component != other_component AND size <= other_reach AND other_size <= reach"
    )
    pivot_aliases = {
        "node": "other",
        "size": "other_size",
        "reach": "other_reach",
        "component": "other_component",
    }

    # Try the smallest set containing each shingle first: it is the likeliest match and often links the whole group.
    groups_df = prefix_df.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.min(F.struct("size", "node", "reach", "component")).alias("pivot"),
        (F.min("component") != F.max("component")).alias("split"),
    )
    entries_df = join_salted(prefix_df, groups_df.filter("split"), "shingle")
    entries_df = search.keep(
        entries_df.filter("least_size <= reach AND size <= most_reach")
    )
    if not entries_df.count():
        return roots_df
    pivot_pairs_df = entries_df.withColumns(
        {alias: F.col("pivot")[field] for field, alias in pivot_aliases.items()}
    )
    roots_df = _merge_components(
        roots_df, search.confirm(pivot_pairs_df.filter(candidate_filter), sets_df)
    )

    entries_df = search.keep(
        _filter_cross_component_groups(
            with_component(
                entries_df.select("shingle", "node", "size", "reach"), roots_df
            ),
            "shingle",
        )
    )
    return (
        _merge_components(
            roots_df,
            checkpoint_df(
                find_links_by_tiles(entries_df, sets_df, search.method.percent)
            ),
        )
        if entries_df.count()
        else roots_df
    )


def _find_duplicate_components(
    search: _LinkSearch, docs: DataFrame, nodes_df: DataFrame
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component."""
    banded_df = nodes_df.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats_df = banded_df.groupBy("bucket").agg(
        F.min("node").alias("other"), F.count("*").alias("members")
    )
    members_df = search.keep(
        join_salted(banded_df, bucket_stats_df.filter("members > 1"), "bucket")
    )

    texts_df = (
        search.only(docs.selectExpr("bigint(doc_id) AS node", "text"), members_df)
        .distinct()
        .coalesce(search.pieces)
    )
    sets_df = store(
        with_text_columns(
            texts_df, search.method.list_shingles, "shingles array<long>"
        ).drop("text"),
        "shingles",
    )
    roots_df = find_component_roots(search.confirm(members_df, sets_df))

    # Skip two-member buckets, since their only pair has already been compared.
    unresolved_df = search.keep(
        _filter_cross_component_groups(
            with_component(members_df.filter("members > 2"), roots_df), "bucket"
        ).select("node")
    )
    return (
        _add_cross_component_links(
            search, search.only(sets_df, unresolved_df), roots_df
        )
        if unresolved_df.count()
        else roots_df
    )


def group_near_duplicates(
    docs: DataFrame, method: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Words are split on ASCII whitespace, with A to Z lowercased. ``component_id`` is the minimum id in
    the connected component, and ``kept`` is true if that is the document's own id. Texts that are null
    or have no words are never linked. Rows with the same id are treated as one document with the links
    of all its texts. Rows with a null id are never linked, have a null component and are kept. Empty
    input returns an empty DataFrame. A task's memory use is proportional to its longest text.
    """
    profiled_docs_df = with_text_columns(
        docs.select(F.col("doc_id").cast("long"), "text"),
        method.profile,
        "n_shingles long, fingerprint binary, buckets array<long>",
    )
    profiles_df = store(profiled_docs_df.drop("text"), "signatures")
    # There is one signature file per corpus partition.
    search = _LinkSearch(
        method,
        max(
            len(profiles_df.inputFiles()),
            docs.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    valid_df = profiles_df.filter("doc_id IS NOT NULL AND fingerprint IS NOT NULL")
    representatives_df = valid_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    nodes_df = store(representatives_df.coalesce(search.pieces), "sets")
    duplicated_nodes_df = nodes_df.filter("copies > 1").select("fingerprint", "node")
    duplicates_df = join_salted(
        valid_df.select("doc_id", "fingerprint"), duplicated_nodes_df, "fingerprint"
    )
    duplicate_links_df = duplicates_df.filter("doc_id != node").selectExpr(
        "doc_id AS node", "node AS root"
    )
    roots_df = _merge_components(
        _find_duplicate_components(search, docs, nodes_df),
        search.keep(duplicate_links_df),
    )
    components_df = with_component(
        profiles_df.selectExpr("doc_id AS node", "n_shingles"), roots_df
    )
    return components_df.selectExpr(
        "node AS doc_id",
        "n_shingles",
        "component AS component_id",
        "node <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Deduplicate to one row per ``group_near_duplicates`` component, keeping the input schema and null-id rows."""
    counts_df = (
        group_near_duplicates(docs, method)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    # List only the ids with rows to drop, so most documents pass through the join unmatched.
    duplicate_ids_df = checkpoint_df(
        counts_df.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("_llm_document"))
    num_duplicate_ids, num_repeated_roots = duplicate_ids_df.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    flagged_df = join_broadcast_or_salted(
        packed_df, duplicate_ids_df, ["doc_id"], "left", num_duplicate_ids
    )
    deduplicated_df = flagged_df.filter("kept IS NULL").select("_llm_document")
    if num_repeated_roots:
        repeated_roots = flagged_df.filter("kept").groupBy("doc_id")
        deduplicated_df = deduplicated_df.union(
            repeated_roots.agg(F.min_by("_llm_document", F.xxhash64("text"))).drop(
                "doc_id"
            )
        )
    return deduplicated_df.select("_llm_document.*")
