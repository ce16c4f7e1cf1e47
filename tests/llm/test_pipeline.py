import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripstrata.llm import token_shards
from tripstrata.llm.frames import store

PASSAGE = generate_text(-7, 30)


def write_input_tables(spark, folder, rows, labels) -> str:
    with_conflicting_columns(
        documents(spark, rows), "position", "rejected"
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Return each stage's output for a corpus seeded with known cases; "zorgon" is a synthetic toxic word."""
    rows = [
        (
            n,
            generate_text(n, 60) + " zorgon" * (n % 10 == 0),
            "aa",
            "hot" if n < 200 else f"s{n % 2}",
        )
        for n in range(300)
    ]
    rows += [
        (401, generate_text(1, 60), "aa", "s0"),
        (402, generate_text(2, 62), "aa", "s1"),
    ]
    rows += [(403, f"{generate_text(403, 50)} {PASSAGE}", "aa", "s1")]
    labels = [(n, int(n % 10 == 0)) for n in range(250)]
    folder = write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows + edge_case_rows(), labels
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {}
    results["input"] = docs.collect()
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        results[name], docs = result.collect(), store(result, name)
    return results


def test_each_filter_removes_only_expected_documents(stages):
    ids = {name: {row.doc_id for row in rows} for name, rows in stages.items()}
    assert ids["input"] - ids["toxicity"] == set(range(0, 300, 10))
    assert ids["toxicity"] - ids["near_dedup"] == {401, 402} and len(
        stages["near_dedup"]
    ) == len(ids["near_dedup"])
    assert ids["near_dedup"] - ids["decontamination"] == {403}


def test_mixing_downsamples_hot_source_without_modifying_rows(stages):
    hot_counts = [
        sum(row.source == "hot" for row in stages[name])
        for name in ("decontamination", "mixing")
    ]
    assert hot_counts[1] < 0.8 * hot_counts[0] and len(stages["mixing"]) > 0.7 * len(
        stages["decontamination"]
    )
    assert all(row in stages["input"] for row in stages["mixing"])


def test_tokens_are_stored_in_mix_order(stages):
    packed = sorted(stages["token_output"], key=lambda row: row.start)
    assert [row.doc_id for row in packed] == [row.doc_id for row in stages["mixing"]]
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in zip(packed, packed[1:])
    )


def test_handles_empty_input(spark, tmp_path):
    token_folder = str(tmp_path / "tokens")
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], []), token_folder
        ).count()
        == 0
    )
    assert token_shards.read_documents(spark, token_folder).count() == 0


def test_run_applies_custom_weights_and_logs_drop_counts(spark, tmp_path, caplog):
    caplog.set_level("INFO", corpus_pipeline.log.name)
    rows = [
        (n, generate_text(n, 20), "aa", "books" if n < 8 else "web") for n in range(100)
    ]
    packed_df = corpus_pipeline.run(
        spark,
        write_input_tables(spark, tmp_path, rows, []),
        weights={"books": 1, "web": 2},
    )
    source_order = "".join(
        "b" if row.doc_id < 8 else "w" for row in packed_df.orderBy("start").collect()
    )
    assert (
        source_order == "wwwwbbbbwwww" * 2 + "wwww"
        and "72 of the 92 documents of web" in caplog.text
    )


def test_stored_order_handles_six_digit_part_numbers(spark, tmp_path):
    file_names = [
        "part-00002-x-c000",
        "part-99999-x-c999",
        "part-99999-x-c1000",
        "part-100000-x-c000",
    ]
    for i, name in enumerate(file_names):
        pq.write_table(
            pa.table({"n": [2 * i, 2 * i + 1]}), tmp_path / f"{name}.snappy.parquet"
        )
    keyed_df = spark.read.parquet(str(tmp_path)).select(
        F.struct(*token_shards.stored_order()).alias("key"), "n"
    )
    assert [row.n for row in keyed_df.orderBy("key").collect()] == list(range(8))
