"""Split text into pre-tokens: substrings whose encoding is context-independent and can be cached.

A pre-token starts at a space or line feed after a visible character, and at a punctuation mark after
an ASCII letter. Texts are left unsplit if the tokenizer could merge tokens across these boundaries.
"""

from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripstrata.llm.batches import build_binary_array, flatten_bytes
from tripstrata.llm.words import mix64

# Maximum pre-token size in a hash table key. The bytes plus a length byte fill three 64-bit words.
KEY_BYTES = 23

_ENCODE_BATCH_SIZE = 2048
_GAP, _MARK = 1, 2
_BOUNDARY_BYTE_CLASSES = bytes(
    _GAP * (byte in b" \n") + _MARK * (byte in b".,;:!?") for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Covers every boundary type, next to characters that normalizers and split patterns treat specially.
_PROBE_TEXT = "It's  Über\tcafé, NO.\n\nYes!?. l'été:1 23; a.b...(x) 中文 É.\r\n so \n  on\u00a0  e\u0301 \u0301x ΑΣ it;\nwe "


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens. Text ``t`` consists of ``distinct[codes[bounds[t]:bounds[t + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def _cuts(data: bytes) -> np.ndarray:
    byte_classes = np.frombuffer(data.translate(_BOUNDARY_BYTE_CLASSES), np.uint8)
    positions = np.flatnonzero(byte_classes > 0)
    padded = np.frombuffer(bytes(3) + data, np.uint8)
    prev1 = padded[positions + 2]
    prev2 = padded[positions + 1]
    prev3 = padded[positions]
    # In UTF-8, non-ASCII whitespace and the SentencePiece space marker start with C2, E1, E2 or E3.
    is_visible = (prev1 > 0x20) & (
        (prev1 < 0x7F)
        | (prev1 > 0x7F) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    return positions[np.where(byte_classes[positions] == _GAP, is_visible, is_letter)]


def split_pretokens(
    texts: pa.Array, prefix: bytes = b"", whole: bool = False
) -> Pretokens:
    """Split UTF-8 texts into pre-tokens, prepending ``prefix`` to each non-empty text.

    If ``whole`` is set, each text is treated as a single pre-token.
    """
    if prefix:
        prefix_scalar = pa.scalar(prefix, texts.type)
        empty = pa.scalar(b"", texts.type)
        texts = pc.if_else(
            pc.equal(texts, empty),
            texts,
            pc.binary_join_element_wise(prefix_scalar, texts, empty),
        )
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    if not whole:
        is_boundary[_cuts(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = build_binary_array(data, boundaries).dictionary_encode()
    return Pretokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def table_keys(pretokens: pa.Array) -> np.ndarray:
    """Pack each pre-token's bytes and length into a key row, or all zeros if it exceeds ``KEY_BYTES``."""
    data, offsets = flatten_bytes(pretokens)
    sizes = np.diff(offsets) * (np.diff(offsets) <= KEY_BYTES)
    word_view = np.ndarray(len(data) + 17, "<u8", data + bytes(24), strides=(1,))
    word_offsets = np.arange(0, 24, 8)
    keys = (
        word_view[offsets[:-1, None] + word_offsets]
        & _LOW_BYTE_MASKS[np.clip(sizes[:, None] - word_offsets, 0, 8)]
    )
    keys[:, 2] |= sizes.astype(np.uint64) << 56
    return keys


class PretokenTable(NamedTuple):
    """A fixed-size, two-way set-associative hash table.

    Entries may be dropped when slots are full, but lookups compare full keys and never return a false match.
    """

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, capacity: int, value_type: type) -> "PretokenTable":
        size = 1 << max(capacity - 1, 1).bit_length()
        return cls(np.zeros((size, 3), np.uint64), np.zeros(size, value_type))

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (
            mix64(mix64(mix64(keys[:, 2]) + keys[:, 1]) + keys[:, 0]).view(np.int64)
            & len(self.values) - 1
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        result = np.full(len(keys), -1)
        home_slots = self._homes(keys)
        for slots in (home_slots, home_slots ^ 1):
            key_diff = self.keys.take(slots, axis=0) ^ keys
            hits = np.flatnonzero(
                (key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2] == 0)
                & (keys[:, 2] != 0)
            )
            result[hits] = self.values[slots[hits]]
        return result

    def put(self, keys: np.ndarray, values: np.ndarray, evict: bool = True) -> None:
        """Insert keys, which must not already be in the table. Earlier keys take priority on collisions.

        If ``evict`` is set, a key with no free slot may replace an existing entry.
        """
        home_slots = self._homes(keys)
        pending = keys[:, 2] != 0
        for way, overwrite in ((0, False), (1, False), (1, evict)):
            slots = home_slots ^ way
            candidates = np.flatnonzero(
                pending & (overwrite | (self.keys[slots, 2] == 0))
            )
            added = candidates[np.unique(slots[candidates], return_index=True)[1]]
            self.keys[slots[added]], self.values[slots[added]], pending[added] = (
                keys[added],
                values[added],
                False,
            )


class _HuggingFaceModel:
    """Adapter for a Hugging Face ``tokenizers`` model loaded from a ``.json`` file."""

    prefix = b""

    def __init__(self, definition: bytes, plain_specials: bool):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = plain_specials
        word = (
            tokenizer.normalizer.normalize_str(" a") if tokenizer.normalizer else " a"
        )
        splits = (
            tokenizer.pre_tokenizer.pre_tokenize_str(word)
            if tokenizer.pre_tokenizer
            else []
        )
        # The model's representation of a leading space, if the pre-tokenizer keeps it attached to the word.
        self._space = splits[0][0][:-1] if len(splits) == 1 else None

    def indivisible(self) -> list[bytes] | None:
        """Return the byte strings that must not be split, or None if splitting is never safe."""
        added = self._tokenizer.get_added_tokens_decoder().values()
        if self._space is None or any(
            token.lstrip or token.rstrip or token.single_word for token in added
        ):
            return None
        words = self._tokenizer.pre_tokenizer.pre_tokenize_str(_PROBE_TEXT)
        return [token.content.encode() for token in added] + [
            _PROBE_TEXT[start:end].encode() for _, (start, end) in words
        ]

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Encode texts sequentially. Batch encoding uses a thread per core, each with a cache that is never freed."""
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Encode pre-tokens, passing lowercase ASCII words directly to the model, which is several times faster."""
        tokenize = self._tokenizer.model.tokenize
        space = self._space
        is_plain = [
            piece[0] == " "
            and piece.isascii()
            and piece.islower()
            and piece[1:].isalpha()
            for piece in pieces
        ]
        fallback_ids = iter(
            self.encode_texts(
                [piece for piece, plain in zip(pieces, is_plain) if not plain]
            )
        )
        return [
            (
                [token.id for token in tokenize(space + piece[1:])]
                if plain
                else next(fallback_ids)
            )
            for piece, plain in zip(pieces, is_plain)
        ]

    def token_bytes(self) -> list[bytes]:
        """Return the raw bytes of each token, indexed by token id.

        Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
        """
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        return [
            (self._tokenizer.id_to_token(i) or "")
            .translate(byte_decoder)
            .encode("latin-1", "replace")
            for i in ids
        ]


class _SentencePieceModel:
    """Adapter for a ``sentencepiece`` model loaded from a ``.model`` file."""

    def __init__(self, definition: bytes):
        self._processor = SentencePieceProcessor(model_proto=definition)
        self.prefix = b" " if self._processor.normalize("a").startswith("▁") else b""

    def indivisible(self) -> list[bytes] | None:
        return self.token_bytes()

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Encode texts that start with ``prefix``, stripping it first because SentencePiece adds it back."""
        return self._processor.encode(
            [text[len(self.prefix) :] for text in texts], num_threads=1
        )

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Encode pre-tokens, prepending a line feed to absorb SentencePiece's dummy prefix and then dropping both."""
        prefix_len = len(self._processor.encode("\n"))
        return [
            ids[prefix_len:]
            for ids in self._processor.encode(
                ["\n" + piece for piece in pieces], num_threads=1
            )
        ]

    def token_bytes(self) -> list[bytes]:
        model = self._processor
        pieces = enumerate(model.id_to_piece(list(range(model.vocab_size()))))
        return [
            (
                bytes.fromhex(piece[3:5])
                if piece[:3] == "<0x" and model.is_byte(i)
                else piece.replace("▁", " ").encode()
            )
            for i, piece in pieces
        ]


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """Return a tokenizer file's extension and contents, from which any executor can build a ``Vocabulary``."""
    if Path(path).suffix not in (".json", ".model"):
        raise ValueError(
            f"{path} is neither a .json file for tokenizers nor a .model file for sentencepiece."
        )
    return Path(path).suffix, Path(path).read_bytes()


class Vocabulary:
    """A Hugging Face or SentencePiece tokenizer that encodes without adding special tokens, truncating or padding.

    ``prefix`` holds the bytes the tokenizer prepends to a text, and ``whole`` is true if texts must not
    be split. With ``plain_specials``, special token strings are encoded as ordinary text.
    """

    def __init__(self, kind: str, definition: bytes, plain_specials: bool = False):
        model = (
            _HuggingFaceModel(definition, plain_specials)
            if kind == ".json"
            else _SentencePieceModel(definition)
        )
        self.prefix = model.prefix
        self.token_bytes = model.token_bytes
        self.whole = not self._can_cut(model)
        self._encode = model.encode_texts if self.whole else model.encode_pieces

    @staticmethod
    def _can_cut(model: _HuggingFaceModel | _SentencePieceModel) -> bool:
        units = model.indivisible()
        if (
            units is None
            or np.diff(split_pretokens(pa.array(units, pa.binary())).bounds).max(
                initial=0
            )
            > 1
        ):
            return False
        probe = split_pretokens(pa.array([_PROBE_TEXT.encode()]), model.prefix)
        pieces = [
            piece.decode() for piece in probe.distinct.take(probe.codes).to_pylist()
        ]
        return [*chain(*model.encode_pieces(pieces))] == model.encode_texts(
            ["".join(pieces)]
        )[0]

    def encode(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each pre-token."""
        strings = [
            piece.decode(errors="replace")
            for piece in pretokens.to_numpy(zero_copy_only=False)
        ]
        batches = (
            strings[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(strings), _ENCODE_BATCH_SIZE)
        )
        encoded = [ids for batch in batches for ids in self._encode(batch)]
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )
