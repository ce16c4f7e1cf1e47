"""Align two tokenizations of the same texts by pointer jumping (Wyllie, 1979).

Both tokenizers segment the same bytes. Overlapping tokens form a group, so a group ends at a token
boundary shared by both. Every token points to the rightmost overlapping token of the other tokenizer,
except that the last A token of a group points to itself. Replacing each pointer with its
successor's halves all paths at once, until every token points to its group's terminal token.

The two tokens that end a group form a link. One is a suffix of the other, so the number of distinct
linked id pairs is bounded by the number of suffixes of vocabulary entries, regardless of corpus size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import (
    build_binary_array,
    flatten_bytes,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
    with_text_columns,
)
from tripstrata.llm.frames import join_broadcast_or_salted, shields_columns
from tripstrata.llm.pretokens import (
    Pretokens,
    PretokenTable,
    Vocabulary,
    read_tokenizer,
    split_pretokens,
    table_keys,
)
from tripstrata.sources.workspace import checkpoint_df

COLUMNS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "groups_a": "array<int>",
    "groups_b": "array<int>",
    "links": "array<long>",
    "notation": "string",
}

# Each cache slot packs a 24-bit pool offset and an 8-bit token count.
_CACHE_SLOTS = 1 << 19
_IDS_PER_SLOT = 8
_PIECE_BYTES = 1 << 18
_ID_BITS = 32


class CachedEncoder:
    """Encodes pre-tokens, caching their token ids in a fixed-size pool that is cleared when full."""

    def __init__(self, vocabulary: Vocabulary, cache_slots: int):
        self._vocabulary = vocabulary
        self._spellings = pa.array(vocabulary.token_bytes(), pa.large_binary())
        self.widths = pc.binary_length(self._spellings).to_numpy()
        self._places = PretokenTable.empty(cache_slots, np.uint32)
        self._pool = np.empty(
            cache_slots * _IDS_PER_SLOT, np.min_scalar_type(len(self.widths))
        )
        self._used = 0

    def _encode_new(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = self._vocabulary.encode(pretokens)
        decoded_bytes, offsets = flatten_bytes(self._spellings.take(ids))
        is_lossless = pc.equal(
            build_binary_array(decoded_bytes, offsets[sizes_to_offsets(sizes)]),
            pretokens,
        ).to_numpy(zero_copy_only=False)
        return ids[np.repeat(is_lossless, sizes)], sizes * is_lossless

    def _remember(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        if self._used + len(ids) > len(self._pool):
            self._places.keys.fill(0)
            self._used = 0
        if len(ids) <= len(self._pool):
            self._pool[self._used : self._used + len(ids)] = ids
            self._places.put(
                keys, (self._used + sizes_to_offsets(sizes)[:-1]) << 8 | sizes
            )
            self._used += len(ids)

    def encode(
        self, pretokens: pa.Array, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat id array and each pre-token's start and size in it. Size is 0 if it does not round-trip."""
        entries = self._places.get(keys)
        hits = np.flatnonzero(entries >= 0)
        misses = np.flatnonzero(entries < 0)
        starts, sizes = entries >> 8, entries & 0xFF
        cached_ids = self._pool[concat_ranges(starts[hits], sizes[hits])]
        new_ids, sizes[misses] = self._encode_new(pretokens.take(misses))
        self._remember(keys[misses], new_ids, sizes[misses])
        order = np.concatenate([hits, misses])
        starts[order] = sizes_to_offsets(sizes[order])[:-1]
        return np.concatenate([cached_ids, new_ids]), starts, sizes


def _token_indexes_by_offset(ends: np.ndarray) -> np.ndarray:
    """Map each byte offset to the index of the token that contains the preceding byte."""
    start_flags = np.zeros(ends.max(initial=0) + 2, np.int32)
    start_flags[ends + 1] = 1
    return np.cumsum(start_flags, out=start_flags)


def label_groups(
    ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's zero-based group, given the end offsets of two tokenizations of the same bytes."""
    a_to_b = _token_indexes_by_offset(ends_b)[ends_a]
    b_to_a = _token_indexes_by_offset(ends_a)[ends_b]
    is_terminal = ends_b[a_to_b] == ends_a
    successors = np.concatenate(
        [np.where(is_terminal, np.arange(len(ends_a)), len(ends_a) + a_to_b), b_to_a]
    )
    unresolved = np.flatnonzero(successors[successors] != successors)
    while len(unresolved):
        successors[unresolved] = jump_targets = successors[successors[unresolved]]
        unresolved = unresolved[successors[jump_targets] != jump_targets]
    labels = (np.cumsum(is_terminal) - 1)[successors]
    return labels[: len(ends_a)], labels[len(ends_a) :]


@dataclass(frozen=True)
class _GroupedTokens:
    """One tokenizer's ``ids``, their ``groups``, each group's last token index (``lasts``) and per-text ``bounds``."""

    ids: np.ndarray
    groups: np.ndarray
    lasts: np.ndarray
    bounds: np.ndarray


class Aligner:
    """Encodes batches of texts with two tokenizers and aligns the resulting tokens."""

    def __init__(
        self, definitions: Sequence[tuple[str, bytes]], cache_slots: int = _CACHE_SLOTS
    ):
        vocabularies = [
            Vocabulary(*definition, plain_specials=True) for definition in definitions
        ]
        self._whole = any(vocabulary.whole for vocabulary in vocabularies)
        self._encoders = [
            CachedEncoder(vocabulary, cache_slots) for vocabulary in vocabularies
        ]
        ids = np.arange(max(len(encoder.widths) for encoder in self._encoders))
        # Each id's ASCII digits, null-padded to seven bytes and followed by a comma.
        self._digits = ids.astype("S8").view("<u8") | np.uint64(ord(",") << 56)

    def _tokens(
        self, pretokens: Pretokens
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each tokenizer's ids, end offsets and text bounds, for the texts that both encode losslessly."""
        unique_pretokens, codes, bounds = pretokens
        keys = table_keys(unique_pretokens)
        encoded = [encoder.encode(unique_pretokens, keys) for encoder in self._encoders]
        is_lossy_pretoken = (encoded[0][2] == 0) | (encoded[1][2] == 0)
        if is_lossy_pretoken.any():
            is_lossless_text = (
                np.diff(sizes_to_offsets(is_lossy_pretoken[codes])[bounds]) == 0
            )
            codes = codes[np.repeat(is_lossless_text, np.diff(bounds))]
            bounds = sizes_to_offsets(np.diff(bounds) * is_lossless_text)
        for encoder, (pool, starts, sizes) in zip(self._encoders, encoded):
            ids = pool.astype(np.int64)[concat_ranges(starts[codes], sizes[codes])]
            yield ids, np.cumsum(encoder.widths[ids]), sizes_to_offsets(sizes[codes])[
                bounds
            ]

    def _notation(self, a: _GroupedTokens, b: _GroupedTokens) -> list[bytes]:
        positions_a = np.arange(len(a.ids)) + np.r_[0, b.lasts + 1][a.groups]
        positions_b = np.arange(len(b.ids)) + (a.lasts + 1)[b.groups]
        cells = np.empty(len(a.ids) + len(b.ids), "<u8")
        cells[positions_a], cells[positions_b] = (
            self._digits[a.ids],
            self._digits[b.ids],
        )
        separators = cells.view(np.uint8)[7::8]
        has_tokens = np.diff(b.bounds) > 0
        separators[positions_a[a.lasts]], separators[positions_b[b.lasts]] = b"|;"
        separators[positions_b[b.bounds[1:][has_tokens] - 1]] = ord("\n")
        lines = iter(cells.tobytes().translate(None, b"\0").split(b"\n"))
        return [next(lines) if is_nonempty else b"" for is_nonempty in has_tokens]

    def align(self, texts: pa.Array, columns: Sequence[str]) -> dict[str, object]:
        ids, ends, bounds = zip(
            *self._tokens(split_pretokens(texts, b" ", self._whole))
        )
        groups = label_groups(*ends)
        a, b = map(
            _GroupedTokens,
            ids,
            groups,
            (np.cumsum(np.bincount(labels)) - 1 for labels in groups),
            bounds,
        )
        group_offsets = np.searchsorted(a.lasts, a.bounds)

        def build_group_lists(tokens: _GroupedTokens) -> pa.Array:
            return build_list_array(
                tokens.groups - np.repeat(group_offsets[:-1], np.diff(tokens.bounds)),
                tokens.bounds,
            )

        column_builders = {
            "n_a": lambda: np.diff(a.bounds),
            "n_b": lambda: np.diff(b.bounds),
            "n_groups": lambda: np.diff(group_offsets),
            "ids_a": lambda: build_list_array(a.ids, a.bounds),
            "ids_b": lambda: build_list_array(b.ids, b.bounds),
            "groups_a": lambda: build_group_lists(a),
            "groups_b": lambda: build_group_lists(b),
            "links": lambda: build_list_array(
                a.ids[a.lasts] << _ID_BITS | b.ids[b.lasts], group_offsets
            ),
            "notation": lambda: self._notation(a, b),
        }
        return {name: column_builders[name]() for name in columns}


@shields_columns
def align_tokens(
    docs: DataFrame, path_a: str, path_b: str, columns: Sequence[str] = tuple(COLUMNS)
) -> DataFrame:
    """Align two tokenizations of each full text, prefixed with a space, and add only the requested ``columns``.

    - ``n_a``, ``n_b``, ``n_groups``: the token and group counts.
    - ``ids_a``, ``ids_b``: the token ids, and ``groups_a``, ``groups_b``: each token's zero-based group.
    - ``links``: for each group, its last A id times 2**32 plus its last B id.
    - ``notation``: the groups' ids as text, such as ``a1,a2|b1;a3|b2,b3``.

    A tokenizer is a byte-level ``.json`` file or a ``.model`` file. Special token strings are treated as plain
    text. A text has no tokens if it is null, empty, or fails to round-trip through either tokenizer.
    Rows, including duplicates, are aligned independently without a shuffle; empty input gives empty output.
    A worker needs about 50 MB for its caches plus 100 bytes per byte of its longest text.
    """
    if not columns or not set(columns) <= COLUMNS.keys():
        raise ValueError(f"Choose columns from {', '.join(COLUMNS)}.")
    # Workers reuse broadcast values across tasks, so the aligner and its caches are reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definitions": [read_tokenizer(path_a), read_tokenizer(path_b)]}
    )

    def align_batch(texts: pa.Array) -> dict[str, object]:
        if "aligner" not in broadcast_state.value:
            broadcast_state.value["aligner"] = Aligner(
                broadcast_state.value["definitions"]
            )
        return broadcast_state.value["aligner"].align(texts, columns)

    schema = ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    return with_text_columns(docs, align_batch, schema, piece_bytes=_PIECE_BYTES)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the link ``count`` per ``id_a`` and ``id_b``, flagging each B id's most frequent pairs as ``is_best``.

    Use the result to map one vocabulary to the other. Duplicate rows are each counted.
    """
    counts_df = (
        aligned_df.select(F.explode("links").alias("link")).groupBy("link").count()
    )
    pairs_df = counts_df.selectExpr(
        f"int(link >> {_ID_BITS}) AS id_a",
        f"int(link % {1 << _ID_BITS}) AS id_b",
        "count",
    )
    return pairs_df.withColumn(
        "is_best", F.expr("count = max(count) OVER (PARTITION BY id_b)")
    )


def score_links(
    aligned_df: DataFrame, counts_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return ``n_links``, ``n_best`` (links flagged as best by ``count_links``) and ``count_sum`` per ``key``.

    All pairs tied for the highest count are best, and a pair missing from ``counts_df`` has count 0.
    Links are aggregated map-side, so only one row per key is shuffled.
    """
    lookup_df = checkpoint_df(
        counts_df.selectExpr(
            f"bigint(id_a) << {_ID_BITS} | id_b AS link", "count", "is_best"
        )
    )
    links_df = aligned_df.select(
        F.col(key).alias("owner"), F.explode_outer("links").alias("link")
    )
    agg_exprs = (
        "count(link) AS n_links",
        "count_if(is_best) AS n_best",
        "sum(coalesce(count, 0)) AS count_sum",
    )
    scores_df = (
        join_broadcast_or_salted(
            links_df, lookup_df, ["link"], "left", lookup_df.count()
        )
        .groupBy("owner")
        .agg(*map(F.expr, agg_exprs))
    )
    return scores_df.withColumnRenamed("owner", key)
