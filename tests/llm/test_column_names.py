"""Test that operators preserve input columns whose names collide with their internal columns."""

import re
from importlib import resources

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, sort_rows, generate_text
from tests.llm.tokenizing import BYTES, PIECES, WORDS
from tripstrata.llm import (
    alignment,
    decontamination,
    language,
    mixing,
    quality,
    secret_scan,
    sharding,
    token_counts,
    toxicity,
)
from tripstrata.llm.token_shards import tokenizer_file

SOURCES = [
    file.read_text("utf-8")
    for file in resources.files("tripstrata.llm").iterdir()
    if file.name.endswith(".py")
]
NAMES = sorted(
    {name for source in SOURCES for name in re.findall(r"_llm_[a-z]+", source)}
)


def make_labels(docs):
    return docs.selectExpr(
        "doc_id", "int(doc_id % 2) AS quality", "int(doc_id % 2) AS toxic"
    )


def make_benchmark_items(docs):
    return docs.filter("doc_id < 2").selectExpr("doc_id AS item_id", "text")


OPERATORS = {
    "language": lambda docs, _: language.identify_language(
        docs, language.fit_language_model(docs, steps=2)
    ),
    "quality": lambda docs, _: quality.score_quality(
        docs, quality.fit_quality_model(docs, make_labels(docs))
    ),
    "toxicity": lambda docs, _: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_chain(docs, make_labels(docs))
    ),
    "decontamination": lambda docs, _: decontamination.find_contamination(
        docs, make_benchmark_items(docs), part_bytes=200
    ),
    "mixing": lambda docs, _: mixing.schedule_sources(docs=docs, weights={"web": 1}),
    "sharding": lambda docs, _: sharding.assign_shards(docs, 3),
    "secrets": lambda docs, folder: secret_scan.scan_versions(
        docs, str(folder / "ledger")
    ),
    "token_counts": lambda docs, _: token_counts.count_tokens(
        docs, tokenizer_file(WORDS)
    ),
    "alignment": lambda docs, _: alignment.align_tokens(
        docs, tokenizer_file(BYTES), tokenizer_file(PIECES)
    ),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_input_columns_with_internal_names(spark, tmp_path, operator):
    docs = documents(
        spark, [(n, generate_text(n, 20), "en", "web") for n in range(6)], 1
    )
    input_df = docs.withColumns(
        {name: F.concat(F.lit(name), "doc_id") for name in NAMES}
    )
    rows = OPERATORS[operator](input_df, tmp_path).select("doc_id", *NAMES).collect()
    assert sort_rows(rows) == [(n, *(f"{name}{n}" for name in NAMES)) for n in range(6)]
