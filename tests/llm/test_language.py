import dataclasses

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripstrata.llm import language, queries

SYLLABLES = {
    "aa": "th er on an he in",
    "bb": "sch ung keit ü ß ei",
    "cc": "ción ñ os ue ado ía",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    return language.fit_language_model(
        documents(spark, rows + edge_case_rows()), steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_model = language.init_model(("a", "b", "c"), rng)
    param_names = [field.name for field in dataclasses.fields(initial_model)][1:]
    model = dataclasses.replace(
        initial_model,
        **{name: getattr(initial_model, name).astype(float) for name in param_names},
    )
    windows = rng.integers(0, 257, (6, 20))
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        logits = model.logits(windows)
        return np.mean(
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(6), labels]
        )

    for name, gradient in language.compute_gradients(model, windows, labels).items():
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        getattr(model, name)[index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_prediction_uses_full_text_not_just_prefix(model):
    text = (
        generate_text(1, 300, SYLLABLES["aa"])
        + " "
        + generate_text(2, 3000, SYLLABLES["bb"])
    )
    assert (
        model.languages[model.probabilities(pa.array([text.encode()])).argmax()] == "bb"
    )


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    rows = [
        (1, generate_text(901, 20, SYLLABLES["cc"])),
        (2, "12 34 €"),
        *edge_case_rows(),
    ]
    predictions = language.identify_language(
        with_conflicting_columns(documents(spark, rows), "score", "lang_pred"), model
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 and row.node == "extra" for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        2,
        9000,
        9001,
        9002,
        9003,
    }
    assert [row.lang_pred for row in predictions if row.doc_id == 1] == ["cc"]


def test_handles_empty_input_and_missing_labels(spark, model):
    assert language.identify_language(documents(spark, []), model).count() == 0
    untrained_model = language.fit_language_model(
        documents(spark, [(1, "text"), (2, None, "aa")])
    )
    assert (
        language.identify_language(documents(spark, [(1, "text")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_fits_hundreds_of_languages_including_one_with_mostly_null_texts(spark):
    rows = [(n, generate_text(n, 5), f"l{n % 201}") for n in range(402)]
    rows += [
        (1000 + n, "text" if n % 1000 == 0 else None, "sparse") for n in range(20_000)
    ]
    assert (
        len(
            language.fit_language_model(
                documents(spark, rows), sample_rows=100, steps=2
            ).languages
        )
        == 202
    )


def test_training_windows_are_sampled_from_full_text(spark):
    docs = documents(
        spark,
        [
            (1, "".join(letter * 50_000 for letter in "abcdefghij"), "aa"),
            (2, "z", "bb"),
        ],
    )
    windows = language.sample_training_windows(docs, 10, 1000).collect()
    assert len(windows) == 1000 and {row.text[0] for row in windows} == set(
        b"abcdefghijz"
    )


def test_probabilities_match_reference_convolution_and_pooling(model):
    text = f"{generate_text(5, 25, SYLLABLES['aa']).upper()} {generate_text(6, 20, SYLLABLES['cc'])}".encode()
    logits = np.zeros(len(model.languages))
    max_width = max(language.FILTER_WIDTHS)
    for start in range(0, len(text), language.WINDOW_BYTES):
        window = list(text[start : start + language.WINDOW_BYTES].lower())
        padded = window + [256] * (language.WINDOW_BYTES + max_width)
        responses = [
            model.embedding[padded[i : i + max_width]].ravel() @ model.filters
            for i in range(language.WINDOW_BYTES)
        ]
        pooled = np.maximum(np.max(responses, axis=0) + model.filter_bias, 0)
        logits += (pooled @ model.output + model.output_bias) * len(window) / len(text)
    assert len(text) > 2 * language.WINDOW_BYTES
    assert model.probabilities(pa.array([text]))[0] == pytest.approx(
        np.exp(logits) / np.exp(logits).sum(), rel=1e-3
    )


def test_language_ties_are_broken_alphabetically(spark, model):
    uniform_model = dataclasses.replace(
        model, output=0 * model.output, output_bias=0 * model.output_bias
    )
    assert (
        language.identify_language(documents(spark, [(1, "ción")]), uniform_model)
        .first()
        .lang_pred
        == "aa"
    )


def test_held_out_accuracy(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out = (
        queries.identify_languages(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        len(held_out) > 250
        and np.mean([row.lang == row.lang_pred for row in held_out]) >= 0.97
    )
