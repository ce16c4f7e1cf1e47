"""Score document quality with k-nearest neighbours (k-NN) in a latent semantic space.

Each text is represented as a TF-IDF vector of hashed terms: words, word shapes and repetition
distances. The space is a truncated SVD of the labelled vectors (Deerwester et al., 1990). The labelled
embeddings are broadcast, and every document is compared with all of them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import build_list_array, with_text_columns
from tripstrata.llm.frames import shields_columns, training_sample
from tripstrata.llm.words import WHITESPACE, TokenizedTexts, mix64, split_words

_WORD_TERMS = 768
_SHAPE_TERMS = 224
# One term per log2 bucket of the distance between repeats of a word or word 4-gram.
_REPEAT_TERMS = 16
_TERMS = _WORD_TERMS + _SHAPE_TERMS + 2 * _REPEAT_TERMS
# Down-weight word features: they mostly capture topic, a weaker quality signal than form.
_WORD_FEATURE_WEIGHT = 0.25
_BLOCK_SIZE = 256
# Maps each byte to its character class for word shapes; punctuation maps to itself.
_BYTE_CLASS = np.array(
    [
        ord(
            "a"
            if char.islower() or char > "\x7f"
            else "A" if char.isupper() else "0" if char.isdigit() else char
        )
        for char in map(chr, range(256))
    ],
    np.uint64,
)


def _word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Encode each word's shape as a short-word flag plus the classes of its first byte and last two bytes."""
    byte_values = np.frombuffer(words.data, np.uint8)
    shapes = (words.ends - words.starts <= 3).astype(np.uint64)
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_CLASS[byte_values[positions]]
    return shapes


def _repetition_features(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and log2 distance bucket for each repeat of a hash within a text."""
    bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        mix64(hashes + text_ids.astype(np.uint64)) << bits
        | np.arange(len(hashes), dtype=np.uint64)
    )
    repeats = np.flatnonzero(sorted_keys[1:] >> bits == sorted_keys[:-1] >> bits)
    distances = (sorted_keys[repeats + 1] - sorted_keys[repeats]).astype(np.float32)
    positions = (sorted_keys[repeats] & np.uint64((1 << bits) - 1)).astype(np.int64)
    return text_ids[positions], np.minimum(
        np.frexp(distances)[1] - 1, _REPEAT_TERMS - 1
    )


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one term frequency vector per text, computed as ``sqrt(term count / word count)``."""
    words = split_words(texts, WHITESPACE, fold_case=False)
    hashes, text_ids = words.hashes(), words.owners()
    starts = np.flatnonzero(text_ids[3:] == text_ids[:-3])
    ngram_hashes = (
        hashes[starts]
        + 3 * hashes[starts + 1]
        + 9 * hashes[starts + 2]
        + 27 * hashes[starts + 3]
    )
    feature_groups = (
        (_WORD_TERMS, text_ids, hashes % _WORD_TERMS),
        (_SHAPE_TERMS, text_ids, mix64(_word_shapes(words)) % _SHAPE_TERMS),
        (_REPEAT_TERMS, *_repetition_features(hashes, text_ids)),
        (_REPEAT_TERMS, *_repetition_features(ngram_hashes, text_ids[starts])),
    )
    counts = [
        np.bincount(
            rows * size + terms.astype(np.int64), minlength=len(texts) * size
        ).reshape(-1, size)
        for size, rows, terms in feature_groups
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(words.counts(), 1)[:, None]).astype(
        np.float32
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN quality model.

    ``projection`` maps term frequencies to the latent space; ``points`` holds the L2-normalized training embeddings.
    """

    projection: np.ndarray
    points: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalize(term_frequencies(texts) @ self.projection)


def predict_knn(
    vectors: np.ndarray, points: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the mean label of each vector's nearest neighbours, weighted by exact cosine similarity.

    Ties with the k-th neighbour are included. Points with zero or negative similarity are excluded.
    """
    scores = np.zeros(len(vectors))
    for start in range(0, len(vectors) if len(points) else 0, _BLOCK_SIZE):
        cosines = vectors[start : start + _BLOCK_SIZE] @ points.T
        kth = max(len(points) - neighbours, 0)
        cutoffs = np.maximum(
            np.partition(cosines, kth, axis=1)[:, kth], np.float32(1e-6)
        )
        neighbour_indices = np.flatnonzero(cosines >= cutoffs[:, None])
        (rows, cols), weights = (
            np.divmod(neighbour_indices, len(points)),
            cosines.ravel()[neighbour_indices],
        )
        positive, total = (
            np.bincount(rows, votes, len(cosines))
            for votes in (weights * labels[cols], weights)
        )
        scores[start : start + _BLOCK_SIZE] = positive / np.maximum(total, 1e-30)
    return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 4000,
    dimensions: int = 48,
) -> QualityModel:
    """Fit the projection and training embeddings on documents whose ``quality`` is 0 or 1 in ``labels``.

    At most ``texts_per_label`` documents are sampled per label, which bounds the data collected and later
    broadcast. Null labels and texts without words are ignored, and identical examples are deduplicated.
    """

    def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "terms": build_list_array(
                term_frequencies(texts).ravel(), np.arange(len(texts) + 1) * _TERMS
            )
        }

    sampled_docs = training_sample(
        docs, labels.select("doc_id", "quality"), "quality", texts_per_label
    )
    features = with_text_columns(sampled_docs, extract_features, "terms array<float>")
    sample = features.select(
        "terms", (F.col("quality").cast("int") > 0).alias("good")
    ).toArrow()
    terms = sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _TERMS)
    targets = np.array(sample["good"].to_pylist(), np.float32)
    examples = {
        (row.tobytes(), label): i
        for i, (row, label) in enumerate(zip(terms, targets))
        if row.any()
    }
    unique_indices = [examples[key] for key in sorted(examples)]
    terms, targets = terms[unique_indices], targets[unique_indices]

    weights = 1 + np.log(
        (1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))
    ).astype(np.float32)
    weights[:_WORD_TERMS] *= _WORD_FEATURE_WEIGHT
    tfidf = _l2_normalize(terms * weights)
    # The right singular vectors of a matrix are the eigenvectors of its Gram matrix.
    components = np.linalg.eigh(tfidf.T @ tfidf)[1][:, ::-1][
        :, : min(dimensions, len(terms))
    ]
    projection = weights[:, None] * components
    return QualityModel(projection, _l2_normalize(terms @ projection), targets)


@shields_columns
def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full text, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Null texts and texts without words score 0, as do all texts if the model has no training examples.
    Rows, including duplicates, are scored independently from their text without a shuffle. Empty input
    gives empty output. Task memory grows in proportion to the longest text.
    """
    if neighbours < 1:
        raise ValueError("At least one neighbour must vote.")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.projection, model.points, model.labels)
    )

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        knn_model = QualityModel(*broadcast_model.value)
        scores = np.clip(
            predict_knn(
                knn_model.embed(texts), knn_model.points, knn_model.labels, neighbours
            ),
            0,
            1,
        )
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_text_columns(docs, score_batch, "score double, predicted int")
