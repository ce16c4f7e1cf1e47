"""Reference tokenizers that encode whole texts, and edge-case inputs for pre-tokenization."""

from collections.abc import Callable
from functools import cache

from hypothesis import strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripstrata.llm.token_shards import tokenizer_file

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

_FRAGMENTS = [
    *" \n\t\r\v\x1c\x00\x7f.,;:!?'\"-1aZéßΣİ中🙂\u0085\u00a0\u1680\u2003\u2028\u3000▁\u0301\ufeff",
    *(
        "  ",
        " the",
        "The",
        "'s",
        "'ll",
        "\n\n",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<s>",
        "<0x41>",
        " " + "long" * 6,
    ),
]
EDGE_CASE_TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(_FRAGMENTS), max_size=40).map("".join)
    | strategies.text(max_size=20),
    min_size=1,
    max_size=8,
)


@cache
def library(
    name: str, plain_specials: bool = False
) -> Tokenizer | SentencePieceProcessor:
    if name == PIECES:
        return SentencePieceProcessor(model_file=tokenizer_file(name))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


def whole_text_encoder(
    name: str, plain_specials: bool = False
) -> Callable[[str], list[int]]:
    tokenizer = library(name, plain_specials)
    return (
        tokenizer.encode
        if name == PIECES
        else lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )
