import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tripstrata.llm import decontamination

ITEMS_SCHEMA = "item_id long, text string"


def reference_split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = reference_split_words(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    results = []
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text, *_ in rows:
        words = reference_split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (
                    item_ids := ngram_index.get(tuple(words[start : start + size]))
                ) is not None:
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(item_ids - {None})
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids)),
                bool(hit_positions),
            )
        )
    return sort_rows(results)


def search(spark, rows, items, **options) -> list[tuple]:
    docs = with_conflicting_columns(
        documents(spark, rows), "n_words", "item_ids", "hit_words", "contaminated"
    )
    result = decontamination.find_contamination(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), **options
    )
    return sort_rows(
        result.select(
            "doc_id", "n_words", "hit_words", "item_ids", "contaminated"
        ).collect()
    )


@pytest.mark.parametrize("window, part_bytes", [(10, 1 << 20), (4, 400), (1, 1 << 20)])
def test_matches_brute_force_with_many_partial_matches(spark, window, part_bytes):
    rng = random.Random(window)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    rows = [(n, make_text(rng.randrange(300))) for n in range(80)]
    items = [(n, make_text(rng.randrange(3, 25))) for n in range(25)]
    assert search(
        spark, rows, items, window=window, part_bytes=part_bytes
    ) == brute_force_contamination(rows, items, window)


def test_handles_edge_case_documents_and_items(spark):
    passage = generate_text(1, 14)
    long_text = edge_case_rows()[6][1]
    halves = [(3, " ".join(passage.split()[:7])), (4, " ".join(passage.split()[7:]))]
    rows = [
        (1, f"So: {passage.upper()}!"),
        (2, "ÉCOLE école"),
        *halves,
        *edge_case_rows(),
    ]
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (2, "École"),
        (3, None),
        (4, "..."),
    ]
    items += [(None, "中文"), (5, long_text[-90:])]
    assert search(spark, rows, items) == brute_force_contamination(rows, items, 10)


def test_shifts_skip_most_positions():
    words = np.arange(1, 41, dtype=np.uint32)
    table = decontamination.PatternTable.build(
        words, np.arange(10, 41), np.zeros(31, int), 10
    )
    assert (
        len(
            table.stops(
                np.random.default_rng(0).integers(0, 1000, 50_000).astype(np.uint32)
            )
        )
        < 500
    )


def test_preserves_clean_rows_and_handles_empty_tables(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, generate_text(1, 50)), *edge_case_rows()]), "contaminated"
    )
    item = (1, generate_text(1, 12))
    clean_df = decontamination.drop_contaminated(
        docs, spark.createDataFrame([item], ITEMS_SCHEMA)
    )
    assert sort_rows(clean_df.collect()) == sort_rows(
        docs.filter("NOT doc_id <=> 1").collect()
    )
    assert search(spark, [(1, "a b")], []) == [(1, 2, [], [], False)]
    assert search(spark, [], [item]) == []
