"""Re-Pair compression (Larsson and Moffat, 2000) of one shard of token ids, with random access.

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. This
implementation replaces all frequent pairs in each round, resolving overlaps in favour of the more
frequent pair. Each rule stores its expanded length, so a range of ids can be decoded on its own.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tripstrata.llm.batches import sizes_to_offsets, run_starts

# A rule stores two symbols and a length, so it needs at least this many occurrences to save space.
MIN_PAIR_COUNT = 4


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and its compressed sequence.

    Symbols below ``terminals`` are token ids. Symbol ``terminals + r`` expands to ``left[r]``
    followed by ``right[r]``.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return sizes_to_offsets(self._symbol_lengths[self.sequence])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        start = max(start, 0)
        stop = len(self) if stop is None else min(stop, len(self))
        token_ids = np.empty(max(stop - start, 0), "<u4")
        if not len(token_ids):
            return token_ids
        symbol_range = slice(
            np.searchsorted(self._offsets, start, "right") - 1,
            np.searchsorted(self._offsets, stop),
        )
        symbols = self.sequence[symbol_range]
        positions = self._offsets[symbol_range] - start
        while len(symbols):
            # Nonterminals are written as placeholders and later overwritten by their first token id.
            token_ids[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            rule_ids = symbols[nonterminal_idx] - self.terminals
            positions = positions[nonterminal_idx]
            left = self.left[rule_ids]
            symbols = np.concatenate([left, self.right[rule_ids]])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths[left]]
            )
            if len(token_ids) < len(self):
                in_range = (positions < len(token_ids)) & (
                    positions + self._symbol_lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
        return token_ids


def _group_pairs(
    sequence: np.ndarray, positions: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions grouped by symbol pair, and the occurrence count of each pair."""
    pairs = sequence[positions].astype(np.int64) * num_symbols + sequence[positions + 1]
    position_bits = len(sequence).bit_length()
    if (num_symbols * num_symbols).bit_length() + position_bits < 64:
        # Sorting pair and position packed into one integer is several times faster than argsort.
        packed = pairs << position_bits | positions
        packed.sort()
        pairs = packed >> position_bits
        positions = packed & (1 << position_bits) - 1
    else:
        order = np.argsort(pairs, kind="stable")
        pairs, positions = pairs[order], positions[order]
    return positions, np.diff(np.flatnonzero(run_starts(pairs)), append=len(pairs))


def _select_non_overlapping(priority: np.ndarray) -> np.ndarray:
    """Return positions whose pair outranks both neighbours, taking every other one in a run of equal pairs."""
    padded = np.pad(priority, 1)
    prev_priority = padded[:-2]
    next_priority = padded[2:]
    is_selected = (priority > prev_priority) & (priority >= next_priority)
    repeat_positions = np.flatnonzero((priority == prev_priority) & (priority > 0))
    indices = np.arange(len(repeat_positions))
    run_offsets = indices - np.maximum.accumulate(
        np.where(run_starts(repeat_positions - indices), indices, 0)
    )
    alternate_positions = repeat_positions[run_offsets % 2 == 1]
    is_selected[alternate_positions] = (
        priority[alternate_positions] >= next_priority[alternate_positions]
    )
    return np.flatnonzero(is_selected)


def compress(token_ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Compress token ids into a grammar, stopping when no pair has ``min_count`` non-overlapping occurrences."""
    sequence = token_ids.astype(np.int32)
    num_terminals = int(sequence.max(initial=-1)) + 1
    lengths = np.ones(num_terminals, np.int64)
    left_symbols = [sequence[:0]]
    right_symbols = [sequence[:0]]
    # A rare pair never becomes frequent, so only recount frequent pairs and pairs containing a new symbol.
    is_active = np.ones(len(sequence), bool)
    while len(positions := np.flatnonzero(is_active[:-1])):
        positions, counts = _group_pairs(sequence, positions, len(lengths))
        is_frequent = counts >= min_count
        positions = positions[np.repeat(is_frequent, counts)]
        counts = counts[is_frequent]
        ranks = np.empty(len(counts), np.int32)
        ranks[
            np.argsort(np.minimum(counts, 0xFFFF).astype(np.uint16), kind="stable")
        ] = np.arange(1, len(counts) + 1)
        priority = np.zeros(len(sequence), np.int32)
        priority[positions] = np.repeat(ranks, counts)
        selected = _select_non_overlapping(priority)
        selected_ranks = priority[selected]
        selected_counts = np.bincount(selected_ranks, minlength=len(counts) + 1)
        meets_min_count = selected_counts >= min_count
        is_active = priority > 0
        if not meets_min_count.any():
            # The top pairs fall short because they self-overlap. Drop them to unblock lower-ranked pairs.
            is_active &= selected_counts[priority] == 0
            continue
        selected = selected[meets_min_count[selected_ranks]]
        selected_ranks = selected_ranks[meets_min_count[selected_ranks]]
        rule_ids = (np.cumsum(meets_min_count) - 1)[selected_ranks]
        rule_positions = np.empty(meets_min_count.sum(), np.int64)
        rule_positions[rule_ids] = selected
        left_symbols.append(sequence[rule_positions])
        right_symbols.append(sequence[rule_positions + 1])
        sequence[selected] = len(lengths) + rule_ids
        lengths = np.concatenate(
            [lengths, lengths[left_symbols[-1]] + lengths[right_symbols[-1]]]
        )
        is_active[selected] = is_active[np.maximum(selected - 1, 0)] = True
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[selected + 1] = False
        keep_idx = np.flatnonzero(keep_mask)
        sequence = sequence[keep_idx]
        is_active = is_active[keep_idx]
    return Grammar(
        num_terminals,
        np.concatenate(left_symbols),
        np.concatenate(right_symbols),
        lengths[num_terminals:],
        sequence,
    )
