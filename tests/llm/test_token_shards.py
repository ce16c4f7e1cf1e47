import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripstrata.llm import queries, token_shards
from tripstrata.llm.encoding import Encoder
from tripstrata.llm.grammar import compress

WORD_TOKENIZER_FILE = token_shards.tokenizer_file("word_bpe_49k.json")
TEXT_FRAGMENTS = [
    *"aZé ÉİΣßñ'.,!?:;1\n\t ́\x1c\x00中🙂<|",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    definition = Path(token_shards.tokenizer_file(request.param)).read_text("utf-8")
    return Encoder(definition), Tokenizer.from_str(definition)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, sizes = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), sizes.tolist()) == (sum(expected, []), [*map(len, expected)])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 30)),
        max_size=12,
    ),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(runs, data):
    ids = [token for run, repeats in runs for token in run * repeats]
    grammar = compress(np.array(ids, int), data.draw(st.integers(2, 4)))
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert (
        grammar.expand().tolist() == ids
        and grammar.expand(start, stop).tolist() == ids[start:stop]
    )


def test_compresses_repeats_and_replaces_all_frequent_pairs():
    passage = np.random.default_rng(0).integers(0, 50_000, 500)
    grammar = compress(np.r_[np.tile(passage, 200), np.full(5000, 7)])
    assert (
        len(grammar.sequence) + 2 * len(grammar.left) < 1200
        and grammar.lengths.max() > 10_000
    )
    sequence = compress(
        np.random.default_rng(1).integers(0, 9, 20_000)
    ).sequence.tolist()
    assert (
        max(
            Counter(
                pair for pair in zip(sequence, sequence[1:]) if pair[0] != pair[1]
            ).values()
        )
        < 4
    )


def expected_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_FILE)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_round_trip_and_random_access_with_edge_case_rows(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(3 * n - 50, generate_text(n, n)) for n in range(150)] + edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "part", "start", "key_0")
    path = str(tmp_path / "store")
    token_shards.write_token_shards(
        docs, path, WORD_TOKENIZER_FILE, 2, shard_bytes=3000
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = expected_ids(row[1] for row in rows)
    actual = token_shards.read_documents(spark, path).orderBy("start").collect()
    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert [row.start for row in actual] == [0, *accumulate(map(len, expected))][:-1]
    chunks = (
        token_shards.read_token_range(spark, path, 777, 9000).orderBy("start").collect()
    )
    assert (
        len(chunks) > 1
        and sum((chunk.ids for chunk in chunks), []) == sum(expected, [])[777:9000]
    )


def test_handles_empty_input(spark):
    assert queries.pack_and_verify(documents(spark, []), ["doc_id"]).count() == 0


def test_query_checksums_match_reference_tokenizer(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    expected = expected_ids(row.text for row in docs)
    offsets = accumulate(map(len, expected), initial=0)
    assert sorted(queries.pack_tokens(spark, data_dir).collect()) == [
        (row.doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, offset, ids in zip(docs, offsets, expected)
    ]


def test_duplicate_doc_ids_are_ordered_deterministically(spark):
    rows = [(7, generate_text(n, 5 + n)) for n in range(12)]
    input_dfs = documents(spark, rows, 1), documents(spark, rows[::-1], 5)
    first, second = (
        sorted(queries.pack_and_verify(docs, ["doc_id"]).collect())
        for docs in input_dfs
    )
    assert first == second and len({row.ids_crc32 for row in first}) == 12
