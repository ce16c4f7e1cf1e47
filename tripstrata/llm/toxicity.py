"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2011).

Categories are predicted in order, and each classifier takes the earlier classifiers' probabilities as
features. Training uses out-of-fold probabilities, so later classifiers learn how reliable those
predictions are on unseen text.

Features are words, word prefixes, and prefixes combined with word length, which generalizes to unseen
inflections. The chain scores a sliding window over the whole text and takes the maximum. A single insult
in a long text is therefore not diluted, and distant weak signals do not add up to a false positive.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import (
    distinct,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    with_text_columns,
)
from tripstrata.llm.frames import shields_columns, training_sample
from tripstrata.llm.words import NOT_ALPHANUMERIC, mix64, split_words
from tripstrata.sources.workspace import cached

WINDOW_WORDS = 64
THRESHOLD = 0.3

_STEM_BYTES = (4, 5, 6, 7)
_FILTER_BITS = 18
# Minimum odds ratio and log-likelihood ratio (evidence) a feature needs for a category to be selected.
_MIN_ODDS_RATIO, _MIN_EVIDENCE = 4.0, 8.0
_LASSO, _RIDGE, _STEPS = 0.2, 0.3, 400
# Adaptive penalties: unscaled at this evidence, and decreasing as evidence grows (after Zou, 2006).
_BASELINE_EVIDENCE = 16.0
_STEPS_PER_SCREENING = 20
_STEPS_PER_WINDOW_CHOICE = 140
_LOGIT_LIMIT = 40.0
_KMEANS_ITERATIONS = 10
_VALUE_UNIT = 2.0**-24


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT)))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and one row of 64-bit keys per feature type (0 if the word is too short)."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    lengths = (words.ends - words.starts).astype(np.uint64)
    keys = [words.hashes()]
    for size, prefixes in zip(_STEM_BYTES, words.heads(*_STEM_BYTES)):
        stems = mix64(prefixes + np.uint64(size << 56))
        keys += [stems * (lengths >= size), mix64(stems + lengths) * (lengths >= size)]
    return words.owners(), np.stack(keys)


def _find_feature_occurrences(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature occurrence's text index, word position and index in the sorted vocabulary, in text order."""
    text_indices, keys = _extract_features(texts)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[vocabulary >> 64 - _FILTER_BITS] = True
    candidates = np.flatnonzero(
        prefilter[(keys >> 64 - _FILTER_BITS).view(np.int64)] & (keys != 0)
    )
    candidate_keys = keys.ravel()[candidates]
    vocab_indices = np.searchsorted(vocabulary, candidate_keys) % max(
        len(vocabulary), 1
    )
    pairs = np.sort(
        (candidates % max(len(text_indices), 1) << 32 | vocab_indices)[
            vocabulary[vocab_indices] == candidate_keys
        ]
    )
    word_indices, vocab_indices = np.divmod(pairs, 1 << 32)
    return (
        text_indices[word_indices],
        word_indices - np.searchsorted(text_indices, text_indices[word_indices]),
        vocab_indices,
    )


@dataclass(frozen=True)
class Examples:
    """A sparse matrix in coordinate (COO) format, with one row per text and one column per feature."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def with_column(self, column: int, values: np.ndarray) -> "Examples":
        new_entries = (np.arange(self.size), np.full(self.size, column), values)
        return Examples(
            self.size,
            *map(
                np.concatenate, zip((self.rows, self.columns, self.values), new_entries)
            ),
        )

    def only(self, rows: np.ndarray, columns: np.ndarray) -> "Examples":
        """Return a copy with all entries outside the row and column masks set to zero."""
        selected = np.flatnonzero(rows[self.rows] & columns[self.columns])
        return Examples(
            self.size,
            self.rows[selected],
            self.columns[selected],
            self.values[selected],
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        return _sigmoid(
            np.bincount(self.rows, self.values * weights[self.columns], self.size)
        )


@dataclass(frozen=True)
class Sightings:
    """Feature occurrences as sparse matrix entries, with an empty sentinel entry at the start of each text.

    Window ``w`` covers entries ``w:reaches[w]``. The n-th occurrence of a feature within one window length
    has the value 1 / n, so a repeated line contributes little more than a single one.
    """

    entries: Examples
    reaches: np.ndarray

    @classmethod
    def of(
        cls, size: int, rows: np.ndarray, words: np.ndarray, places: np.ndarray
    ) -> "Sightings":
        text_starts = np.searchsorted(rows, np.arange(size))
        sentinels = (np.arange(size), -WINDOW_WORDS, 0)
        rows, words, columns = (
            np.insert(values, text_starts, sentinel)
            for values, sentinel in zip((rows, words, places + 1), sentinels)
        )
        # Cap gaps at one window length, and use that length between texts, to keep positions small.
        positions = np.cumsum(
            np.where(
                columns > 0,
                np.minimum(np.diff(words, prepend=0), WINDOW_WORDS),
                WINDOW_WORDS,
            )
        )
        sort_keys = columns * (positions.max(initial=0) + 1) + positions
        order = np.argsort(sort_keys)
        repeat_counts = np.empty(len(rows))
        first_in_window = np.searchsorted(
            sort_keys[order], sort_keys[order] - WINDOW_WORDS, "right"
        )
        repeat_counts[order] = np.arange(len(rows)) - first_in_window + 1
        return cls(
            Examples(size, rows, columns, (columns > 0) / repeat_counts),
            np.searchsorted(positions, positions + WINDOW_WORDS),
        )

    def logits(self, weights: np.ndarray, earlier: Sequence[np.ndarray]) -> np.ndarray:
        """Return a classifier's logit for each window, given the ``earlier`` classifiers' window probabilities."""
        # Use fixed-point prefix sums so that a window's sum does not depend on the preceding entries.
        prefix_sums = sizes_to_offsets(
            np.rint(
                self.entries.values * weights[self.entries.columns] / _VALUE_UNIT
            ).astype(np.int64)
        )
        chain_contribution = sum(map(np.multiply, earlier, weights[::-1]))
        return (
            weights[0]
            + (prefix_sums[self.reaches] - prefix_sums[:-1]) * _VALUE_UNIT
            + chain_contribution
        )

    def peaks(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window, taking the first on ties."""
        rows = self.entries.rows
        max_indices = np.flatnonzero(
            scores
            == np.maximum.reduceat(scores, np.flatnonzero(run_starts(rows)))[rows]
        )
        return max_indices[run_starts(rows[max_indices])]

    def worst_windows(
        self, weights: np.ndarray, earlier: Sequence[np.ndarray]
    ) -> Examples:
        """Return inputs for each text's top-scoring window: intercept, features, then ``earlier`` in reverse order."""
        entries = self.entries
        starts = self.peaks(self.logits(weights, earlier))
        selected = concat_ranges(starts, self.reaches[starts] - starts)
        examples = Examples(
            entries.size,
            entries.rows[selected],
            entries.columns[selected],
            entries.values[selected],
        )
        for offset_from_end, window_probs in enumerate(earlier, 1):
            examples = examples.with_column(
                len(weights) - offset_from_end, window_probs[starts]
            )
        return examples.with_column(0, np.ones(entries.size))


def _fit_logistic(
    occurrences: Sightings,
    earlier: Sequence[np.ndarray],
    labels: np.ndarray,
    train_mask: np.ndarray,
    evidence: np.ndarray,
) -> np.ndarray:
    """Fit an elastic-net logistic regression with proximal gradient steps.

    Uses the rows in ``train_mask`` and the columns with enough ``evidence``. Column 0 is the intercept.
    The other weights are constrained to be non-negative, so padding a text with benign words cannot
    offset abuse. Each text's highest-scoring window is periodically reselected as the weights converge.
    """
    num_features = len(evidence)
    feature_mask = evidence >= _MIN_EVIDENCE
    penalty_scale = (_BASELINE_EVIDENCE / np.maximum(evidence[1:], _MIN_EVIDENCE)) ** 2

    def compute_gradient(subset: Examples) -> np.ndarray:
        errors = (subset.probabilities(weights) - labels) * train_mask
        gradient = np.bincount(
            subset.columns, subset.values * errors[subset.rows], num_features
        )
        gradient[1:] += (_RIDGE * weights[1:] + _LASSO) * penalty_scale
        return gradient

    weights, second_moment, first_moment = (
        np.zeros(num_features),
        np.full(num_features, 1e-8),
        np.zeros(num_features),
    )
    num_positive = labels[train_mask].sum()
    num_negative = (1 - labels[train_mask]).sum()
    if not num_positive or not num_negative:
        # Fitting needs both classes. Always predict negative so nothing is flagged without evidence.
        weights[0] = -_LOGIT_LIMIT
        return weights
    weights[0] = np.log(num_positive / num_negative)
    for step in range(_STEPS):
        if step % _STEPS_PER_WINDOW_CHOICE == 0:
            examples = occurrences.worst_windows(
                weights + 0.01 * feature_mask, earlier
            ).only(train_mask, feature_mask)
        if step % _STEPS_PER_SCREENING == 0:
            # Most weights converge to zero. Skip their columns until their gradient turns negative.
            active_set = examples.only(
                train_mask,
                (weights != 0)
                | (compute_gradient(examples) < 0)
                | (np.arange(num_features) == 0),
            )
        gradient = compute_gradient(active_set)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        weights -= 0.3 * (1 - step / _STEPS) * first_moment / np.sqrt(second_moment)
        np.maximum(weights[1:], 0, out=weights[1:])
    return weights


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain with one ``weights`` row per category: intercept, ``vocabulary``, then categories in reverse."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        occurrences = Sightings.of(
            len(texts), *_find_feature_occurrences(texts, self.vocabulary)
        )
        category_probs = []
        for weights in self.weights:
            category_probs.append(_sigmoid(occurrences.logits(weights, category_probs)))
        return [
            window_probs[occurrences.peaks(window_probs)]
            for window_probs in category_probs
        ]


def fit_chain_weights(
    occurrences: Sightings, labels: np.ndarray, folds: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Fit the weights of each classifier. ``labels`` has one column per category, with NaN for missing labels.

    ``evidence`` has one row of feature scores per fold, computed without that fold, and a final row for all data.
    """
    # Give earlier classifiers' outputs the mean feature evidence, self-weighted so many weak features cannot dilute it.
    mean_evidence = (evidence**2).sum(axis=1) / np.maximum(evidence.sum(axis=1), 1)
    evidence = np.column_stack(
        [
            np.full(len(evidence), _BASELINE_EVIDENCE),
            evidence,
            *[mean_evidence] * labels.shape[1],
        ]
    )
    chain_weights = []
    out_of_fold_probs = []
    window_folds = folds[occurrences.entries.rows]
    for column in labels.T:
        is_labelled = ~np.isnan(column)
        target = np.nan_to_num(column)
        window_probs = np.zeros(len(window_folds))
        chain_weights.append(
            _fit_logistic(
                occurrences, out_of_fold_probs, target, is_labelled, evidence[-1]
            )
        )
        if len(chain_weights) < labels.shape[1]:
            for fold in np.unique(folds):
                weights = _fit_logistic(
                    occurrences,
                    out_of_fold_probs,
                    target,
                    is_labelled & (folds != fold),
                    evidence[fold],
                )
                window_probs[window_folds == fold] = _sigmoid(
                    occurrences.logits(weights, out_of_fold_probs)[window_folds == fold]
                )
            out_of_fold_probs.append(window_probs)
    return np.array(chain_weights)


def _cluster_toxic_texts(
    entries: Examples, is_toxic: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Cluster the toxic texts' feature sets with spherical k-means. Return one 0/1 column per cluster, largest first.

    Each centroid is initialized from a text with many features and low similarity to the previous centroids.
    """
    is_toxic_feature = is_toxic[entries.rows] & (entries.columns > 0)
    rows, columns = np.divmod(
        distinct((entries.rows << 32 | entries.columns)[is_toxic_feature]), 1 << 32
    )
    feature_counts = np.bincount(rows, minlength=entries.size)
    similarity = np.zeros((num_clusters, entries.size))
    if not num_clusters or not len(rows):
        return similarity.T

    def compute_centroid_similarity(members: np.ndarray) -> np.ndarray:
        centroid = np.bincount(columns, members[rows] / np.sqrt(feature_counts[rows]))
        return np.bincount(
            rows, centroid[columns] / np.sqrt(feature_counts[rows]), entries.size
        ) / (np.linalg.norm(centroid) or 1)

    for cluster in range(num_clusters):
        similarity[cluster] = compute_centroid_similarity(
            np.arange(entries.size)
            == np.argmax(feature_counts * (1 - similarity.max(axis=0)) ** 8)
        )
    for _ in range(_KMEANS_ITERATIONS):
        members = (similarity.argmax(axis=0) == np.arange(num_clusters)[:, None]) & (
            feature_counts > 0
        )
        similarity = np.array([*map(compute_centroid_similarity, members)])
    return members[np.argsort(-members.sum(axis=1), kind="stable")].T


def _select_features(
    sample: DataFrame, num_categories: int, folds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features positively associated with any category, and their ``evidence`` for ``fit_chain_weights``.

    Features are counted over the sample in Spark, and only those that meet the thresholds are collected.
    """

    def extract_feature_sets(texts: pa.Array) -> dict[str, pa.Array]:
        text_indices, keys = _extract_features(texts)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        feature_sets = [
            distinct(keys[:, start:end].ravel()).view(np.int64)
            for start, end in zip(offsets, offsets[1:])
        ]
        return {
            "features": build_list_array(
                np.concatenate(feature_sets), np.cumsum([0, *map(len, feature_sets)])
            )
        }

    def build_count_exprs(fold: int) -> list[Column]:
        """Count the texts outside ``fold``, in total and per category. Pass ``folds`` to count all texts."""
        is_train = F.col("fold") != fold
        return [
            F.count_if(is_train),
            *(
                F.count_if(is_train & (F.col("labels")[i] == 1))
                for i in range(num_categories)
            ),
        ]

    def build_evidence_expr(fold: int, size: int, *category_totals: int) -> Column:
        (doc_freq, *counts), max_evidence = build_count_exprs(fold), F.lit(0.0)
        for positives, base_rate in (
            (positives, total / size)
            for positives, total in zip(counts, category_totals)
            if 0 < total < size
        ):
            negatives = doc_freq - positives
            log_likelihood_ratio = positives * F.log(
                positives / doc_freq / base_rate
            ) + F.zeroifnull(negatives * F.log(negatives / doc_freq / (1 - base_rate)))
            max_evidence = F.greatest(
                max_evidence,
                F.when(
                    positives * (1 - base_rate)
                    > _MIN_ODDS_RATIO * negatives * base_rate,
                    log_likelihood_ratio,
                ),
            )
        return max_evidence

    totals_by_fold = sample.agg(
        *(F.array(*build_count_exprs(fold)) for fold in range(folds + 1))
    ).first()
    featurized = with_text_columns(sample, extract_feature_sets, "features array<long>")
    by_feature = (
        featurized.select(F.explode("features").alias("key"), "labels", "fold")
        .filter("key != 0")
        .groupBy("key")
    )
    scored = by_feature.agg(
        F.array(
            *(
                build_evidence_expr(fold, *totals)
                for fold, totals in enumerate(totals_by_fold)
            )
        ).alias("evidence")
    )
    selected = scored.filter(F.array_max("evidence") >= _MIN_EVIDENCE).toArrow()
    keys = selected["key"].to_numpy().view(np.uint64)
    evidence = np.array(selected["evidence"].to_pylist())
    return np.sort(keys), evidence.reshape(-1, folds + 1)[np.argsort(keys)].T


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    labelled_categories: Sequence[str] = ("toxic",),
    learned_kinds: int | None = None,
    texts_per_label: int = 4000,
    folds: int = 3,
) -> ToxicityChain:
    """Train a classifier for each of ``labelled_categories``: 0/1 columns of ``labels``, with the overall label last.

    If only the overall label is given, three ``learned_kinds`` are prepended by default. These are clusters
    of the toxic texts based on their selected features. They are named ``kind_1``, ``kind_2`` and so on,
    because a cluster may just reflect a topic or a language.

    At most ``texts_per_label`` documents are sampled per overall label value, and all features that are
    predictive in that sample are used. Examples are deduplicated, and identical texts share a fold. A null
    label excludes a row from that classifier, and a null overall label excludes it from all of them. A category
    that lacks positive or negative examples is never predicted, so a chain trained on no rows flags nothing.
    """
    num_clusters = (
        3 * (len(labelled_categories) == 1) if learned_kinds is None else learned_kinds
    )
    categories = (
        *(f"kind_{cluster + 1}" for cluster in range(num_clusters)),
        *labelled_categories,
    )
    if len(set(categories)) < len(categories):
        raise ValueError(
            f"The categories {', '.join(categories)} need different names."
        )
    label_columns = {
        f"label_{i}": (F.col(name).cast("int") > 0).cast("int")
        for i, name in enumerate(labelled_categories)
    }
    sampled_docs = training_sample(
        docs,
        labels.withColumns(label_columns).select("doc_id", *label_columns),
        [*label_columns][-1],
        texts_per_label,
    )
    examples = sampled_docs.select(
        "text",
        F.array(*label_columns).alias("labels"),
        F.xxhash64("text").alias("hash"),
    ).distinct()
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    with cached(
        examples.withColumn("fold", F.pmod("hash", F.lit(folds))).coalesce(
            num_partitions
        )
    ) as sample:
        vocabulary, evidence = _select_features(sample, len(label_columns), folds)

        def extract_occurrences(texts: pa.Array) -> dict[str, pa.Array]:
            text_indices, word_positions, vocab_indices = _find_feature_occurrences(
                texts, vocabulary
            )
            offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
            return {
                "words": build_list_array(word_positions, offsets),
                "places": build_list_array(vocab_indices, offsets),
            }

        featurized = with_text_columns(
            sample, extract_occurrences, "words array<int>, places array<int>"
        )
        table = featurized.drop("text").toArrow().sort_by("hash")
    word_positions = table["words"].combine_chunks()
    vocab_indices = table["places"].combine_chunks()
    columns = (
        word_positions.value_parent_indices(),
        word_positions.flatten(),
        vocab_indices.flatten(),
    )
    occurrences = Sightings.of(
        len(table), *(column.to_numpy().astype(np.int64) for column in columns)
    )
    label_matrix = np.array(table["labels"].to_pylist(), float).reshape(
        -1, len(label_columns)
    )
    targets = np.hstack(
        [
            _cluster_toxic_texts(
                occurrences.entries, label_matrix[:, -1] == 1, num_clusters
            ),
            label_matrix,
        ]
    )
    return ToxicityChain(
        categories,
        vocabulary,
        fit_chain_weights(occurrences, targets, table["fold"].to_numpy(), evidence),
    )


@shields_columns
def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``p_<category>`` for each category, and ``rejected``, true if the last probability is at least ``threshold``.

    Null and empty texts get the chain's probabilities for a text with no features. Each row, including
    duplicates, is scored independently on its full text, without a shuffle. Empty input produces empty
    output. A task needs about 50 bytes of memory per byte of its longest text.
    """
    prob_columns = [f"p_{category}" for category in chain.categories]

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        category_probs = chain.probabilities(texts)
        return dict(
            zip(prob_columns, category_probs), rejected=category_probs[-1] >= threshold
        )

    return with_text_columns(
        docs,
        score_batch,
        "".join(f"`{name}` double, " for name in prob_columns) + "rejected boolean",
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the documents that ``score_toxicity`` rejects, preserving the input columns."""
    wrapped_docs = docs.select("text", F.struct("*").alias("_llm_document"))
    return (
        score_toxicity(wrapped_docs, chain, threshold)
        .filter("NOT rejected")
        .select("_llm_document.*")
    )
