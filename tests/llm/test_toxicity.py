import math
import random
import re
from functools import cache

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
from tripstrata.llm import queries, toxicity

# Synthetic toxic terms: any word starting with "zorg" is an insult, "vlax" is a threat, and both are toxic.
RUDE = ("zorgon", "zorgle", "zorgish")
MENACING = "vlax"
LABELS_SCHEMA = "doc_id long, insult int, menace int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    rows = edge_case_rows()
    labels = [
        (9000, 0, 0, 0),
        (9001, None, None, 0),
        (9007, 0, 0, None),
        (None, 1, 1, 1),
    ]
    for n in range(300):
        insult, menace = n % 10 == 0, n % 10 == 1
        rows.append(
            (
                n,
                f"{generate_text(n, 30)} {RUDE[n % 3] * insult} {MENACING * menace} {generate_text(-n, 10)}",
            )
        )
        labels.append(
            (
                n,
                int(insult),
                None if n % 50 == 2 else int(menace),
                int(insult or menace),
            )
        )
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    return toxicity.fit_toxicity_chain(
        documents(spark, rows), labels_df, ["insult", "menace", "toxic"]
    )


def test_detects_categories_for_unseen_suffix_and_single_word_in_long_text(
    spark, chain
):
    rows = [
        (1, generate_text(700, 40)),
        (2, "ba Zorgumly, be"),
        (3, generate_text(701, 100_000) + " vlax"),
    ]
    actual = {
        row.doc_id: row
        for row in toxicity.score_toxicity(documents(spark, rows), chain).collect()
    }
    assert [actual[n].rejected for n in (1, 2, 3)] == [False, True, True]
    assert (
        actual[2].p_insult > 0.5 > actual[2].p_menace
        and actual[3].p_menace > 0.5 > actual[3].p_insult
    )


def test_later_classifiers_use_earlier_probabilities(chain):
    upstream_weights = chain.weights[:, : len(chain.vocabulary) : -1]
    assert (upstream_weights[2, :2] > 0).all() and not np.triu(upstream_weights).any()


def test_overfitted_classifier_gets_low_weight():
    """Each example has a unique feature, so the first classifier is perfect in-fold and uninformative out-of-fold."""
    num_examples, target = 60, np.arange(60) % 2.0
    rows = np.arange(num_examples)
    occurrences = toxicity.Sightings.of(
        num_examples, rows, np.zeros(num_examples, int), rows
    )
    evidence = np.full((4, num_examples), toxicity._BASELINE_EVIDENCE)
    weights = toxicity.fit_chain_weights(
        occurrences, np.c_[target, target], rows % 3, evidence
    )
    assert weights[1, -1] < 0.5 < weights[1, 1 : 1 + num_examples].max()


def test_learns_large_toxic_vocabulary(spark):
    rng = random.Random(1)
    # Random strings serve as synthetic toxic terms.
    words = ["".join(rng.choices("cfghjlnpqrstvwxyz", k=9)) for _ in range(240)]
    rows = [
        (n, f"{generate_text(n, 12)} {words[n % 240] * (n < 13 * 240)}")
        for n in range(7000)
    ]
    labels = spark.createDataFrame(
        [(n, int(n < 13 * 240)) for n, _ in rows], "doc_id long, toxic int"
    )
    model = toxicity.fit_toxicity_chain(documents(spark, rows), labels)
    unseen_texts = pa.array(
        [f"{generate_text(-n, 20)} {word}".encode() for n, word in enumerate(words)]
    )
    assert model.categories == ("kind_1", "kind_2", "kind_3", "toxic")
    assert np.mean(model.probabilities(unseen_texts)[-1] >= toxicity.THRESHOLD) >= 0.95


def reference_chain_probabilities(
    chain: toxicity.ToxicityChain, texts: list[str | None]
) -> list[list[float]]:
    """Return each classifier's maximum probability per text, scoring a window from every word with a known feature."""
    columns = {key: index + 1 for index, key in enumerate(chain.vocabulary)}
    width = toxicity.WINDOW_WORDS
    results = []

    @cache
    def get_feature_columns(word: str) -> list[int]:
        return [
            columns[key]
            for key in toxicity._extract_features(pa.array([word.encode()]))[1].ravel()
            if key in columns
        ]

    for text in texts:
        words = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
        hits = [
            (pos, column)
            for pos, word in enumerate(words)
            for column in get_feature_columns(word)
        ]
        values = [
            1 / sum(c == column and 0 <= pos - other < width for other, c in hits)
            for pos, column in hits
        ]
        window_probs = []
        for start in {-width, *(pos for pos, _ in hits)}:
            window_probs.append(probs := [])
            for weights in chain.weights.tolist():
                logit = weights[0] + sum(
                    weights[c] * v
                    for (pos, c), v in zip(hits, values)
                    if 0 <= pos - start < width
                )
                logit += sum(
                    prob * weight for prob, weight in zip(probs, weights[::-1])
                )
                probs.append(1 / (1 + math.exp(-logit)))
        results.append([*map(max, zip(*window_probs))])
    return results


def test_query_matches_reference_chain(spark, data_dir, monkeypatch):
    fit, models = toxicity.fit_toxicity_chain, []
    monkeypatch.setattr(
        toxicity,
        "fit_toxicity_chain",
        lambda *args: models.append(fit(*args)) or models[0],
    )
    scored_df = queries.score_toxicity(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    rows = scored_df.filter("length(text) < 600").collect()
    expected = reference_chain_probabilities(models[0], [row.text for row in rows])
    assert np.allclose(
        [[row[f"p_{name}"] for name in models[0].categories] for row in rows],
        expected,
        atol=1e-6,
    )
    assert [row.toxic for row in rows] == [probs[-1] >= 0.3 for probs in expected]
    assert any(row.toxic and row.held_out for row in rows)


def test_sliding_windows_match_reference_on_long_texts(chain):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(["ba", *RUDE, MENACING], [weight, 1, 1, 1, 1], k=1500))
        for weight in (90, 300, 900)
    ]
    actual = chain.probabilities(pa.array([text.encode() for text in texts]))
    assert np.allclose(
        np.transpose(actual),
        reference_chain_probabilities(chain, texts),
        rtol=0,
        atol=1e-6,
    )


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark, chain):
    docs = with_conflicting_columns(
        documents(spark, [(1, "zorgon"), *edge_case_rows()]), "rejected", "p_toxic"
    )
    filtered_df = toxicity.drop_toxic(docs, chain)
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs.filter("NOT doc_id <=> 1").collect()
    )


def test_handles_empty_input_and_empty_labels(spark, chain):
    assert toxicity.score_toxicity(documents(spark, []), chain).count() == 0
    empty_model = toxicity.fit_toxicity_chain(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        toxicity.drop_toxic(
            documents(spark, [(1, "idiot"), (2, None)]), empty_model
        ).count()
        == 2
    )


@pytest.fixture(scope="module")
def held_out(spark, data_dir) -> tuple[toxicity.ToxicityChain, list]:
    larger_data_dir = data_dir.replace("sf0.01", "sf0.1")
    docs, labels = (
        queries.read_table(spark, larger_data_dir, name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_chain(docs, labels.filter("doc_id % 3 != 0"))
    scored_df = toxicity.score_toxicity(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), model
    )
    return (
        model,
        scored_df.orderBy("doc_id").select("text", "toxic", "rejected").collect(),
    )


def test_held_out_accuracy(held_out):
    """Allow imperfect recall: some toxic texts contain only terms too rare to learn from 300 examples."""
    assert np.mean([row.rejected for row in held_out[1] if row.toxic]) >= 0.9
    assert np.mean([row.rejected for row in held_out[1] if not row.toxic]) <= 0.002


def test_text_length_does_not_cause_false_positives_or_negatives(held_out):
    (model, rows), rng = held_out, random.Random(3)
    clean_texts = [row.text or "" for row in rows if not row.toxic and not row.rejected]
    toxic_text = min((row.text for row in rows if row.toxic and row.rejected), key=len)
    long_texts = ["\n".join(rng.sample(clean_texts, 215)) for _ in range(60)]
    # Inject toxic content into the last two texts.
    texts = [
        *long_texts,
        f"{long_texts[0]} {toxic_text}",
        f"{long_texts[1]} idiot {long_texts[2]}",
    ]
    flags = [
        model.probabilities(pa.array([text.encode()]))[-1][0] >= toxicity.THRESHOLD
        for text in texts
    ]
    assert (
        np.mean([*map(len, long_texts)]) > 500_000
        and sum(flags[:60]) <= 3
        and all(flags[60:])
    )
