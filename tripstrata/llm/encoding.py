"""Text encoding with the ``tokenizers`` library, cached so that each distinct word is tokenized only once."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripstrata.llm.batches import flatten_bytes, sizes_to_offsets, concat_ranges
from tripstrata.llm.words import WHITESPACE, split_words

_MAX_CACHED_WORDS = 1_500_000
_ENCODE_BATCH_SIZE = 256
_PUNCTUATION = b".,;:!?"
_LETTERS = "".join(
    char for char in map(chr, [*range(128), *range(0xC0, 0x100)]) if char.isalpha()
)
_IS_LETTERS = re.compile(f"[{_LETTERS}]+").fullmatch
# If encoding this text word by word changes its token ids, fall back to encoding whole texts.
_PROBE_TEXT = (
    "It's  Über\tcafé, NO.\n\nYes!?. l'été:1 23; a.b...(x) 中文 É.\r\v\f " + _LETTERS
)


def _flatten_token_ids(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
    return (
        np.array([token for sequence in sequences for token in sequence], np.int32),
        sizes,
    )


class Encoder:
    """Batch encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer ignores case and whitespace and never merges across words, token ids are cached
    per word, and words of plain letters are passed directly to its model. Both are much faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added = [
            token.content.encode().lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.int32)
        self._offsets = sizes_to_offsets([])
        self._by_word = (
            tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None
        )
        if self._by_word:
            self._spelling = {ord(letter): self._spell(letter) for letter in _LETTERS}
            probe = pa.array([_PROBE_TEXT.encode()])
            self._by_word = np.array_equal(
                self._encode_words(probe)[0], self._encode_whole(probe)[0]
            )

    def _spell(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            self._tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(piece for piece, _ in pieces)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        batches = (
            strings[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(strings), _ENCODE_BATCH_SIZE)
        )
        encode = self._tokenizer.encode_batch_fast
        return _flatten_token_ids(
            [
                encoding.ids
                for batch in batches
                for encoding in encode(batch, add_special_tokens=False)
            ]
        )

    def _encode_new_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        translation_table = self._spelling
        strings = (
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        )
        return _flatten_token_ids(
            [
                (
                    [token.id for token in tokenize(word.translate(translation_table))]
                    if _IS_LETTERS(word)
                    else encode(word, add_special_tokens=False).ids
                )
                for word in strings
            ]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, WHITESPACE, suffixes=_PUNCTUATION)
        encoded = words.values().dictionary_encode()
        cache_to_batch = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[cache_to_batch[cache_to_batch >= 0]] = np.flatnonzero(
            cache_to_batch >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = encoded.dictionary.take(cache_misses)
        new_ids, new_sizes = self._encode_new_words(new_words)
        ids = np.concatenate([self._ids, new_ids])
        offsets = np.concatenate(
            [self._offsets, self._offsets[-1] + np.cumsum(new_sizes)]
        )
        if len(self._words) < _MAX_CACHED_WORDS:
            self._words, self._ids, self._offsets = (
                pa.concat_arrays([self._words, new_words]),
                ids,
                offsets,
            )
        # Gather from this batch's words only, for better memory locality.
        sizes = offsets[cache_indices + 1] - offsets[cache_indices]
        ids = ids[concat_ranges(offsets[cache_indices], sizes)]
        codes = encoded.indices.to_numpy()
        return ids[
            concat_ranges(sizes_to_offsets(sizes)[codes], sizes[codes])
        ], np.diff(sizes_to_offsets(sizes[codes])[words.bounds])

    def _has_added_token(self, texts: pa.Array) -> bool:
        lowercased = flatten_bytes(texts)[0].lower()
        return any(token in lowercased for token in self._added)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning the concatenated token ids and the token count of each text."""
        if self._by_word and not self._has_added_token(texts):
            return self._encode_words(texts)
        if len(texts) <= (1 if self._by_word else _ENCODE_BATCH_SIZE):
            return self._encode_whole(texts)
        halves = self.encode(texts[: len(texts) // 2]), self.encode(
            texts[len(texts) // 2 :]
        )
        return tuple(map(np.concatenate, zip(*halves)))
