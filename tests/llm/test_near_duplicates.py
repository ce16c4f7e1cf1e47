import random
from itertools import combinations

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
from tripstrata.llm import near_duplicates, tiles
from tripstrata.llm.components import find_component_roots
from tripstrata.llm.near_duplicates import MinMaxHashing


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text, *_ in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 175 * len(x & y) >= 75 * (len(x) + len(y))
    ]
    roots = reference_connected_components(
        [doc_id for doc_id, _ in doc_shingles], edges
    )
    return sort_rows(
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    )


def group(spark, rows) -> list[tuple]:
    return sort_rows(
        near_duplicates.group_near_duplicates(
            with_conflicting_columns(documents(spark, rows))
        ).collect()
    )


def test_signatures_estimate_similarity_without_bias():
    words = [f"w{n}" for n in range(404)]
    texts = pa.array([" ".join(words[:304]).encode(), " ".join(words[100:]).encode()])
    hashers = [MinMaxHashing(seed=seed) for seed in range(150)]
    estimates = [
        np.equal(*hasher.signatures(hasher.shingle_sets(texts))).mean()
        for hasher in hashers
    ]
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.01)
        and np.var(estimates) < 1.3 * 0.25 / 160
    )


def test_handles_threshold_boundary_short_texts_and_edge_cases(spark):
    words = [f"w{n}" for n in range(44)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:34]).upper()),
        (3, " ".join(f"x{word}" for word in words)),
        (4, " ".join(f"x{word}" for word in words[:33])),
        (5, "a  b\tc"),
        (-6, "A b c\n"),
        (7, "a b"),
        (8, "É"),
        (9, "é"),
        (10, edge_case_rows()[6][1] + " more"),
        (11, generate_text(50, 40)),
        (11, generate_text(51, 40)),
        (12, generate_text(51, 41)),
        *edge_case_rows(),
    ]
    expected = brute_force_near_duplicates(rows)
    assert {(2, 30, 1, False), (4, 29, 4, True), (12, 37, 11, False)} <= set(expected)
    assert group(spark, rows) == expected


def test_finds_all_duplicates_in_hot_buckets(spark, either_scale):
    """Find chains, mass duplicates and matches between later members in buckets dominated by boilerplate."""
    rng = random.Random(3)
    boilerplate = generate_text(1, 100)
    base_words = generate_text(2, 400).split()
    texts = [
        f"{boilerplate} {generate_text(100 + n, rng.randrange(12, 60))}"
        for n in range(120)
    ]
    texts += [
        f"{text} {generate_text(n, rng.randrange(20, 60))}"
        for n, text in enumerate(texts[60:90])
    ]
    texts += [" ".join(base_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [generate_text(3, 80)] * 50 + [
        f"{generate_text(3, 80)} {generate_text(n, 3)}" for n in range(50)
    ]
    for _ in range(60):
        edited_words = (
            generate_text(rng.random(), 1) if rng.random() < 0.025 else word
            for word in generate_text(4, 150).split()
        )
        texts.append(" ".join(edited_words))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert group(spark, rows) == brute_force_near_duplicates(rows)


def test_tiled_comparison_finds_all_duplicates_in_templated_texts(spark, monkeypatch):
    """Nearly every pair shares a bucket and a rare shingle, but few meet the similarity threshold."""
    rng = random.Random(4)
    original_tile_members = tiles.tile_members
    captured_dfs = []
    rows = [
        (
            n,
            " ".join(
                f"{generate_text(field, 16)} {field}v{rng.randrange(8)}"
                for field in range(12)
            ),
        )
        for n in range(600)
    ]
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 70_000)
    monkeypatch.setattr(
        tiles,
        "tile_members",
        lambda entries: captured_dfs.append(original_tile_members(entries))
        or captured_dfs[0],
    )
    expected = brute_force_near_duplicates(rows)
    assert (
        group(spark, rows) == expected
        and 100 < sum(is_kept for *_, is_kept in expected) < 550
    )
    assert 600 < captured_dfs[0].count() <= 4 * 600


def test_intersection_sizes_with_many_columns():
    rng = random.Random(5)
    left, right = (
        [rng.sample(range(-5000, 5000), size) for size in sizes]
        for sizes in ((1, 9000, 40), (7000, 3))
    )
    sizes = tiles.intersection_sizes(pa.array(left), pa.array(right))
    assert sizes.tolist() == [[len({*a} & {*b}) for b in right] for a in left]


def test_large_near_duplicate_group_forms_one_component(spark):
    rows = [
        (n, f"{generate_text(5, 80)} ending{n}" if n % 3 else generate_text(n + 10, 40))
        for n in range(1, 900)
    ]
    assert group(spark, rows) == sort_rows(
        (n, len(shingles(text)), 1 if n % 3 else n, n == 1 or not n % 3)
        for n, text in rows
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark, either_scale):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [*zip(nodes, nodes[1:]), *((999, leaf) for leaf in range(300, 350))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(find_component_roots(edges_df).collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_keeps_one_row_per_duplicate_group(spark, either_scale):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (1, generate_text(1, 60)),
                (2, generate_text(1, 61)),
                (2, generate_text(1, 61)),
                *edge_case_rows(),
            ],
        )
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = ((doc_id, "extra") for doc_id in [1, None, *range(9000, 9008)])
    assert sort_rows(deduplicated_df.select("doc_id", "kept").collect()) == sort_rows(
        expected
    )


def test_handles_empty_input(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).count() == 0
