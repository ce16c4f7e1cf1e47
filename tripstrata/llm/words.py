"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tripstrata.llm.batches import flatten_bytes, sizes_to_offsets

WHITESPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits.
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words.

    Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def values(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.data.replace(b" ", b"")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def _eight_bytes(self) -> np.ndarray:
        """Return the little-endian uint64 starting at each byte offset, zero-padded at the end of the data."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

    def heads(self, *lengths: int) -> list[np.ndarray]:
        """Return every word's prefix packed into a uint64, for each given length (at most eight bytes)."""
        prefixes = (
            self._eight_bytes()[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, 8)]
        )
        return [prefixes & _LOW_BYTE_MASKS[length] for length in lengths]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        chunks = self._eight_bytes()
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64)
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            next_chunks = (
                chunks[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ next_chunks)
            pending_indices = pending_indices[remaining_bytes > 8]
        for word_index in pending_indices:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def split_words(
    texts: pa.Array, separators: bytes, fold_case: bool = True, suffixes: bytes = b""
) -> TokenizedTexts:
    """Split UTF-8 texts on ``separators``, which must be ASCII and include the space character.

    ``fold_case`` lowercases A-Z only. A byte in ``suffixes`` starts a new word when it follows a-z.
    """
    data, offsets = flatten_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    data = data.translate(translation_table.lower() if fold_case else translation_table)
    codes = np.frombuffer(data, np.uint8)
    is_word_byte = codes != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    if suffixes:
        is_suffix = np.frombuffer(
            data.translate(bytes(byte in suffixes for byte in range(256))), bool
        )
        preceding_indices = np.flatnonzero(is_suffix[1:])
        continues_word[
            preceding_indices[
                (codes[preceding_indices] >= ord("a"))
                & (codes[preceding_indices] <= ord("z"))
            ]
            + 1
        ] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))
