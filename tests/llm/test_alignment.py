import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings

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
    library,
    whole_text_encoder,
)
from tripstrata.llm import alignment, queries
from tripstrata.llm.pretokens import read_tokenizer
from tripstrata.llm.token_shards import tokenizer_file


def files() -> list[str]:
    return [tokenizer_file(BYTES), tokenizer_file(PIECES)]


@cache
def piece_bytes(token: int) -> bytes:
    piece = library(PIECES).id_to_piece(token)
    return (
        bytes([int(piece[1:-1], 16)])
        if library(PIECES).is_byte(token)
        else piece.replace("▁", " ").encode()
    )


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Return each group's A and B token ids by encoding the full text and splitting at shared token boundaries."""
    ids_a = whole_text_encoder(BYTES, True)(f" {text}")
    ids_b = whole_text_encoder(PIECES)(text or "")
    if not text or b"".join(map(piece_bytes, ids_b)) != f" {text}".encode():
        return []
    # Byte-level vocabulary entries have one character per byte.
    ends_a = list(accumulate(len(library(BYTES).id_to_token(token)) for token in ids_a))
    ends_b = list(accumulate(len(piece_bytes(token)) for token in ids_b))
    shared_boundaries = set(ends_a) & set(ends_b)
    grouped_ids = ([[]], [[]])
    for groups, ids, ends in zip(grouped_ids, (ids_a, ids_b), (ends_a, ends_b)):
        for token, end in zip(ids, ends):
            groups[-1].append(token)
            if end in shared_boundaries:
                groups.append([])
    return list(zip(*grouped_ids))[:-1]


def notation(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_report(rows: list) -> list[tuple]:
    aligned = [(row[0], plain_groups(row[1])) for row in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = Counter()
    for (_, b), count in link_counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            sum(link_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(link_counts[a[-1], b[-1]] for a, b in groups),
            hashlib.sha256(notation(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, groups in aligned
    ]


@cache
def forgetful_aligner() -> alignment.Aligner:
    """Return an aligner with caches small enough to overflow constantly."""
    return alignment.Aligner([*map(read_tokenizer, files())], cache_slots=32)


@settings(max_examples=500, deadline=None)
@given(EDGE_CASE_TEXTS)
def test_groups_match_reference(texts):
    result = forgetful_aligner().align(
        pa.array([text.encode() for text in texts]), alignment.COLUMNS
    )
    for row, groups in enumerate(map(plain_groups, texts)):
        assert result["notation"][row].decode() == notation(groups) and result[
            "n_groups"
        ][row] == len(groups)
        assert result["links"][row].as_py() == [
            a[-1] * 2**32 + b[-1] for a, b in groups
        ]
        for side, suffix in enumerate("ab"):
            expected = [
                (group_id, token)
                for group_id, group in enumerate(groups)
                for token in group[side]
            ]
            assert (
                list(
                    zip(
                        result[f"groups_{suffix}"][row].as_py(),
                        result[f"ids_{suffix}"][row].as_py(),
                    )
                )
                == expected
            )


def test_long_run_of_misaligned_tokens_forms_one_group():
    ends_a = np.r_[2:200_001:2, 200_003]
    ends_b = np.r_[1:200_000:2, 200_000, 200_001, 200_003]
    groups_a, groups_b = alignment.label_groups(ends_a, ends_b)
    assert groups_a.tolist() == [0] * 100_000 + [1] and groups_b.tolist() == [
        0
    ] * 100_001 + [1, 1]


def test_tied_links_all_rank_best_and_unseen_links_score_zero(spark):
    def make_links_df(*rows):
        packed = ([a * 2**32 + b for a, b in row] for row in rows)
        return spark.createDataFrame(
            list(enumerate(packed)), "doc_id long, links array<long>"
        )

    link_counts = alignment.count_links(
        make_links_df([(1, 9), (2, 9), (3, 9)], [(1, 9), (2, 9), (3, 8)])
    )
    assert sort_rows(link_counts.collect()) == [
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 8, 1, True),
        (3, 9, 1, False),
    ]
    scored_df = alignment.score_links(
        make_links_df([(1, 9), (2, 9), (3, 9), (7, 7)], []), link_counts
    )
    assert sort_rows(scored_df.collect()) == [(0, 4, 2, 5), (1, 0, 0, 0)]


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "unbelievably so"), (2, None)]),
        "links",
        "n_a",
        "n_best",
        "link",
    )
    aligned_df = alignment.align_tokens(docs, *files())
    rows = aligned_df.orderBy("doc_id").collect()
    assert [row.notation for row in rows] == [
        notation(plain_groups("unbelievably so")),
        "",
    ]
    assert [(row.link, row.n_a) for row in rows] == [
        ("extra", len(row.ids_a)) for row in rows
    ]
    scores = (
        alignment.score_links(aligned_df, alignment.count_links(aligned_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_best for row in scores] == [len(row.links) for row in rows]
    with pytest.raises(ValueError, match="Choose columns"):
        alignment.align_tokens(docs, *files(), columns=["tokens"])


@pytest.mark.parametrize("is_empty", [False, True])
def test_query_handles_edge_cases_and_empty_input(spark, tmp_path, is_empty):
    rows = (
        []
        if is_empty
        else [
            *edge_case_rows(),
            (1, "a ▁ b"),
            (2, "<|endoftext|> <s>"),
            (3, generate_text(3, 50)),
        ]
    )
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sort_rows(
        queries.align_tokenizers(spark, str(tmp_path)).collect()
    ) == sort_rows(reference_report(rows))


def test_query_matches_reference(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sort_rows(queries.align_tokenizers(spark, data_dir).collect()) == sort_rows(
        reference_report(rows)
    )
