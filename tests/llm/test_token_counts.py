import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.tokenizing import (
    EDGE_CASE_TEXTS,
    BYTES,
    PIECES,
    WORDS,
    whole_text_encoder,
)
from tripstrata.llm import queries, token_counts
from tripstrata.llm.pretokens import (
    PretokenTable,
    Vocabulary,
    read_tokenizer,
    table_keys,
)
from tripstrata.llm.token_shards import tokenizer_file


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def make_counter(
    vocabulary: Vocabulary, pretokens: list[str], cache_size: int
) -> token_counts.TokenCounter:
    return token_counts.TokenCounter(
        vocabulary,
        token_counts.build_length_table(vocabulary, to_binary_array(pretokens)),
        cache_size,
    )


@cache
def crowded_counter(name: str) -> token_counts.TokenCounter:
    """Return a token counter with a cache small enough to force frequent evictions."""
    vocabulary = Vocabulary(*read_tokenizer(tokenizer_file(name)))
    assert not vocabulary.whole
    return make_counter(vocabulary, [" the", ".", "a"], 16)


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
@settings(max_examples=300, deadline=None)
@given(EDGE_CASE_TEXTS)
def test_counts_match_reference_tokenizer(name, texts):
    encode = whole_text_encoder(name)
    assert crowded_counter(name).count(to_binary_array(texts)).tolist() == [
        len(encode(text)) for text in texts
    ]


def test_encodes_only_when_both_cache_tiers_miss():
    counter = make_counter(
        Vocabulary(*read_tokenizer(tokenizer_file(WORDS))), [" the", " of"], 1024
    )
    for text, expected_encoded in (
        (" the of the", 0),
        (" the zebu of zebu", 1),
        (" zebu yak", 2),
        (" yak zebu", 2),
    ):
        counter.count(to_binary_array([text]))
        assert counter.encoded == expected_encoded


def test_pretoken_table_distinguishes_padding_from_content_and_skips_oversized_keys():
    table = PretokenTable.empty(64, np.int32)
    keys = table_keys(to_binary_array(["a", "a\0", "b" * 23, "b" * 24, "c" * 24]))
    table.put(keys[[0, 2, 3]], np.array([1, 2, 3]))
    assert table.get(keys).tolist() == [1, -1, 2, -1, -1]


@pytest.mark.parametrize("change", [{"use_regex": False}, {"add_prefix_space": True}])
def test_split_sensitive_tokenizer_falls_back_to_whole_texts(change):
    definition = json.loads(read_tokenizer(tokenizer_file(BYTES))[1])
    definition["pre_tokenizer"] |= change
    vocabulary = Vocabulary(".json", json.dumps(definition).encode())
    texts = ["So, it is.\nYes", "", "."]
    expected = [
        len(encoding.ids)
        for encoding in Tokenizer.from_str(json.dumps(definition)).encode_batch(texts)
    ]
    assert (
        vocabulary.whole
        and make_counter(vocabulary, ["."], 16).count(to_binary_array(texts)).tolist()
        == expected
    )


@pytest.mark.parametrize("name", [WORDS, PIECES])
def test_handles_edge_case_rows_and_conflicting_columns_without_shuffle(spark, name):
    rows = edge_case_rows()
    encode = whole_text_encoder(name)
    docs = with_conflicting_columns(
        documents(spark, rows), "n_tokens", "pretoken", "uses"
    )
    counts_df = token_counts.count_tokens(docs, tokenizer_file(name))
    expected = [
        (row[0], len((row[1] or "").encode()), len(encode(row[1] or "")), "extra")
        for row in rows
    ]
    assert sort_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "uses").collect()
    ) == sort_rows(expected)
    plans = (
        df._jdf.queryExecution().executedPlan().toString() for df in (docs, counts_df)
    )
    assert len({plan.count("Exchange") for plan in plans}) == 1


def test_broadcast_tier_is_bounded_and_starts_with_most_frequent_pretoken(spark):
    docs = documents(
        spark, [(n, generate_text(n, 200) + " often" * 50) for n in range(40)]
    )
    pretokens = token_counts.find_frequent_pretokens(docs, entries=10)
    assert len(pretokens) == 10 and pretokens[0].as_py() == b" often"


def test_handles_empty_input_and_rejects_invalid_tokenizer_config(spark, monkeypatch):
    assert (
        token_counts.count_tokens(documents(spark, []), tokenizer_file(WORDS)).count()
        == 0
    )
    with pytest.raises(ValueError, match="neither"):
        token_counts.count_tokens(documents(spark, []), "ranks.tiktoken")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokenizer_file(WORDS)


def test_query_matches_reference_tokenizer(spark, data_dir):
    encode = whole_text_encoder(WORDS)
    texts = {
        row.doc_id: row.text or ""
        for row in queries.read_table(spark, data_dir, "documents").collect()
    }
    sizes = (
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    )
    assert sort_rows(queries.count_tokens(spark, data_dir).collect()) == sort_rows(
        (*row, row[2] > 2048) for row in sizes
    )
