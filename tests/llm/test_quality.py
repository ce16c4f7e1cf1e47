import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripstrata.llm import quality, queries


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text: all caps with excessive punctuation."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60) if n % 2 else generate_low_quality_text(n))
        for n in range(60)
    ] + edge_case_rows()
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (None, 1),
        (9000, 1),
        (9004, None),
        (9007, 1),
        (77, 0),
    ]
    return quality.fit_quality_model(
        documents(spark, rows),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )


def test_predict_knn_matches_brute_force():
    rng = np.random.default_rng(0)
    points, vectors = (
        rng.normal(size=(count, 6)).astype(np.float32) for count in (90, 600)
    )
    labels = rng.integers(0, 2, 90)
    for vector, score in zip(vectors, quality.predict_knn(vectors, points, labels, 5)):
        nearest = sorted(
            ((float(point @ vector), label) for point, label in zip(points, labels)),
            reverse=True,
        )[:5]
        assert score == pytest.approx(
            sum(w * label for w, label in nearest) / sum(w for w, _ in nearest),
            abs=1e-5,
        )


def test_quality_scores_match_brute_force(spark, model):
    rows = [
        (n, f"{generate_text(100 + n, 5 * n)} {generate_low_quality_text(200 + n)}")
        for n in range(25)
    ]
    scored_rows = quality.score_quality(documents(spark, rows), model).collect()
    for row in scored_rows:
        vector = (
            quality.term_frequencies(pa.array([row.text.encode()]))[0].astype(float)
            @ model.projection
        )
        cosines = (
            point @ vector / np.linalg.norm(point) / np.linalg.norm(vector)
            for point in model.points
        )
        nearest = sorted(zip(cosines, model.labels), reverse=True)[:7]
        assert row.score == pytest.approx(
            sum(w * label for w, label in nearest) / sum(w for w, _ in nearest),
            abs=1e-4,
        )
    assert {row.predicted for row in scored_rows} == {0, 1}


def test_predict_knn_includes_all_tied_neighbours():
    assert quality.predict_knn(
        np.ones((1, 1)), np.ones((4, 1)), np.array([1, 0, 0, 0]), 1
    ).tolist() == [0.25]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        (1, generate_text(500, 60)),
        (2, generate_low_quality_text(501)),
        *edge_case_rows(),
    ]
    actual = quality.score_quality(
        with_conflicting_columns(documents(spark, rows), "score", "predicted"), model
    ).collect()
    assert len(actual) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    scores = {row.doc_id: row.score for row in actual}
    assert (
        scores[1] > 0.9
        and scores[2] < 0.1
        and scores[9000] == scores[9001] == scores[9002] == 0
    )


def test_training_sample_size_is_bounded(spark):
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(200)])
    model = quality.fit_quality_model(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality"), texts_per_label=10
    )
    assert 10 < len(model.points) <= 20


def test_handles_empty_input_and_empty_labels(spark, model):
    empty_df = documents(spark, [])
    assert quality.score_quality(empty_df, model).count() == 0
    empty_model = quality.fit_quality_model(
        empty_df, empty_df.selectExpr("doc_id", "1 AS quality")
    )
    assert (
        quality.score_quality(documents(spark, [(1, "some text")]), empty_model)
        .first()
        .score
        == 0
    )


def test_held_out_accuracy(spark, data_dir):
    labels = queries.read_table(spark, data_dir, "labels")
    held_out = (
        queries.score_quality(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.85
        )
