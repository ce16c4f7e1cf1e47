import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import reference_split_words
from tripstrata.llm import search
from tripstrata.llm.words import WHITESPACE, split_words


def brute_force_search(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    docs = [
        (doc_id, Counter(reference_split_words(text)))
        for doc_id, text, *_ in rows
        if doc_id is not None
    ]
    avg_doc_len = np.mean([counts.total() for _, counts in docs])
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.log(1 + (len(docs) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    results = []
    for query_id in {query_id for query_id, *_ in queries} - {None}:
        terms = {
            term
            for qid, text, *_ in queries
            if qid == query_id
            for term in reference_split_words(text)
        }
        scored = []
        for doc_id, counts in docs:
            length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_len)
            term_scores = [
                idf[term] * 2.2 / (1 + length_norm / counts[term])
                for term in terms & counts.keys()
            ]
            scored += [(-round(math.fsum(term_scores), 6), doc_id)] * bool(term_scores)
        results += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sort_rows(results)


def run(spark, path, rows, queries, shard_bytes=1 << 20, **options) -> list[tuple]:
    search.build_index(
        with_conflicting_columns(documents(spark, rows), "terms", "wave"),
        str(path),
        shard_bytes,
    )
    queries_df = with_conflicting_columns(
        documents(spark, queries), "terms", "score"
    ).withColumnRenamed("doc_id", "query_id")
    return sort_rows(search.search_index(queries_df, str(path), **options).collect())


@pytest.mark.parametrize("shard_bytes, batch_terms", [(1 << 20, 1 << 20), (4000, 400)])
def test_matches_brute_force_regardless_of_sharding(
    spark, tmp_path, shard_bytes, batch_terms
):
    rng = random.Random(0)
    texts = [
        generate_text(
            n, rng.randrange(1, 80), rng.choice(["a b c", "d e f g h", "a d x y"])
        )
        for n in range(700)
    ]
    rows = list(zip(rng.sample(range(5000), 1000), texts + [texts[0]] * 300))
    queries = [*rows[:700:35], (-1, "a"), (-2, "unknown words")]
    actual = run(
        spark, tmp_path, rows, queries, shard_bytes, k=7, batch_terms=batch_terms
    )
    assert actual == brute_force_search(rows, queries, 7)


def test_handles_edge_case_documents_and_queries(spark, tmp_path):
    rows = [(1, "Alpha beta"), (2, "gamma"), *edge_case_rows()]
    queries = [(1, "alpha"), (1, "GAMMA"), *edge_case_rows()]
    assert run(spark, tmp_path, rows, queries, k=3) == brute_force_search(
        rows, queries, 3
    )


@pytest.mark.parametrize(
    "rows, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_or_null_input_returns_no_hits(spark, tmp_path, rows, queries):
    assert run(spark, tmp_path, rows, queries) == []


def test_skips_blocks_below_score_threshold():
    texts = [b"common rare"] * 3 + [b"common filler filler"] * 2000
    shard = search.IndexShard(
        search.build_index_shard(np.arange(len(texts)), pa.array(texts)),
        3.0,
        search.Bm25(),
    )
    terms = split_words(pa.array([b"common rare"]), WHITESPACE).hashes().view(np.int64)
    batch = {
        "query_ids": np.zeros(1, int),
        "bounds": np.array([0, 2]),
        "codes": np.arange(2),
        "vocabulary": terms,
    }
    top_k = search.TopKCollector(
        batch | {"idf": np.array([0.1, 6.0])}, floors=np.ones(1), k=3
    )
    top_k.search(shard)
    assert (
        top_k.hits()["doc_id"].to_pylist() == [0, 1, 2]
        and top_k.blocks_scored == 1
        and top_k.blocks_skipped == 31
    )


@pytest.mark.parametrize("k", [1, 5, 40])
def test_posting_list_pruning_preserves_results(k):
    """Words follow a Zipf distribution, so queries of every length cover long and short posting lists and ties."""
    rng = random.Random(k)
    zipf_weights = [1 / rank for rank in range(1, 3001)]

    def sample_text(num_words: int) -> str:
        return " ".join(
            f"w{word}" for word in rng.choices(range(3000), zipf_weights, k=num_words)
        )

    texts = [sample_text(rng.randrange(1, 60)) for _ in range(1500)]
    rows = list(enumerate(rng.sample(texts + texts[:10] * 50, 2000)))
    queries = list(
        enumerate(
            [sample_text(num_words) for num_words in (1, 2, 3, 5, 8, 40) * 15]
            + texts[:20]
        )
    )
    doc_freqs = Counter(word for _, text in rows for word in set(text.split()))
    term_ids = {word: index for index, word in enumerate(doc_freqs)}
    counts = np.array(list(doc_freqs.values()))
    query_term_ids = [
        [term_ids[word] for word in set(text.split()) & term_ids.keys()]
        for _, text in queries
    ]
    batch = {
        "query_ids": np.arange(len(queries)),
        "bounds": np.cumsum([0, *map(len, query_term_ids)]),
        "codes": np.array(sum(query_term_ids, [])),
        "vocabulary": split_words(pa.array([" ".join(doc_freqs).encode()]), WHITESPACE)
        .hashes()
        .view(np.int64),
        "idf": np.log1p((len(rows) - counts + 0.5) / (counts + 0.5)),
    }
    top_k = search.TopKCollector(batch, np.zeros(len(queries)), k)
    avg_doc_len = np.mean([len(text.split()) for _, text in rows])
    for shard_id in range(5):
        ids, texts = zip(*rows[shard_id::5])
        top_k.search(
            search.IndexShard(
                search.build_index_shard(np.array(ids), pa.array(texts, pa.binary())),
                avg_doc_len,
                search.Bm25(),
            )
        )
    expected = [
        (query_id, doc_id, score)
        for query_id, _, doc_id, score in brute_force_search(rows, queries, k)
    ]
    assert sorted(zip(*top_k.hits().to_pydict().values())) == sorted(expected)


def test_scans_only_essential_posting_lists():
    texts = (
        [b"common weak rare"] * 3
        + [b"common weak filler"] * 70
        + [b"common filler filler"] * 2000
    )
    shard = search.IndexShard(
        search.build_index_shard(np.arange(len(texts)), pa.array(texts)),
        3.0,
        search.Bm25(),
    )
    terms = (
        split_words(pa.array([b"common weak rare"]), WHITESPACE).hashes().view(np.int64)
    )
    batch = {
        "query_ids": np.zeros(1, int),
        "bounds": np.array([0, 3]),
        "codes": np.arange(3),
        "vocabulary": terms,
    }
    for min_score, scanned, scores in (
        (0.5, 76, [7.1] * 3),
        (5.0, 3, [7.1] * 3),
        (7.1, 3, [7.1] * 3),
        (7.2, 0, []),
    ):
        top_k = search.TopKCollector(
            batch | {"idf": np.array([0.1, 1.0, 6.0])},
            floors=np.array([min_score]),
            k=3,
        )
        top_k.search(shard)
        assert (top_k.postings_walked, top_k.hits()["score"].to_pylist()) == (
            scanned,
            scores,
        )
