"""Language identification with a byte-level convolutional network (based on Kim, 2014).

The network consists of a byte embedding, convolutional filters of several widths, global max pooling
and a softmax over languages. Its input is a fixed-length window. Each text is split into consecutive
windows that cover all of its bytes, and their logits are averaged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.llm.batches import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_bytes,
    with_text_columns,
)
from tripstrata.llm.frames import sample_per_class, shields_columns

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_ID = 256
_BATCH_SIZE = 64
_MIN_TEXTS_PER_LANGUAGE = 16
_LEARNING_RATE = 0.02
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A byte-level CNN language classifier.

    ``filters`` has one column per filter. Narrower filters are zero-padded to the maximum width.
    """

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """Return embedding patches of the maximum filter width, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        spans = np.lib.stride_tricks.sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, axis=1
        )
        return np.ascontiguousarray(spans[:, ::_EMBEDDING_DIM].swapaxes(0, 1))

    def responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def pool(self, responses: np.ndarray) -> np.ndarray:
        return np.maximum(responses.max(axis=0) + self.filter_bias, 0)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        return (
            self.pool(self.responses(self.patches(windows))) @ self.output
            + self.output_bias
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities of shape (texts, languages), weighting each window by its byte length."""
        byte_codes, offsets = _to_byte_codes(texts)
        window_counts = np.maximum(-(-np.diff(offsets) // WINDOW_BYTES), 1)
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_idx] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        sizes = np.minimum(offsets[text_idx + 1] - starts, WINDOW_BYTES)
        batches = (
            slice(i, i + _BATCH_SIZE) for i in range(0, len(starts), _BATCH_SIZE)
        )
        logits = np.concatenate(
            [
                self.logits(_extract_windows(byte_codes, starts[batch], sizes[batch]))
                for batch in batches
            ]
        )
        logit_sums = np.add.reduceat(
            logits * sizes[:, None], sizes_to_offsets(window_counts)[:-1]
        )
        return _softmax(logit_sums / np.maximum(np.diff(offsets), 1)[:, None])


def _to_byte_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    return (
        np.frombuffer(data.lower() + bytes(WINDOW_BYTES + _MAX_FILTER_WIDTH), np.uint8),
        offsets,
    )


def _extract_windows(
    byte_codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return one row per window, padded so that a filter can start at every position."""
    padded_length = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    windows = np.lib.stride_tricks.sliding_window_view(byte_codes, padded_length)[
        starts
    ].astype(np.int16)
    windows[np.arange(padded_length) >= sizes[:, None]] = _PADDING_ID
    return windows


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _width_mask() -> np.ndarray:
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
        < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH) * _EMBEDDING_DIM
    )


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute gradients of the mean cross-entropy. Max pooling routes them only to each filter's argmax."""
    patches = model.patches(windows)
    responses = model.responses(patches)
    pooled = model.pool(responses)
    max_positions = responses.argmax(axis=0)
    row_idx = np.arange(len(windows))
    grad_logits = _softmax(pooled @ model.output + model.output_bias)
    grad_logits[row_idx, labels] -= 1
    grad_logits /= len(windows)
    grad_responses = (grad_logits @ model.output.T) * (pooled > 0)
    patch_codes = windows[
        row_idx[:, None, None], max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
    ].ravel()
    grad_patches = (grad_responses[:, :, None] * model.filters.T).reshape(
        -1, _EMBEDDING_DIM
    )
    return {
        "embedding": np.stack(
            [
                np.bincount(patch_codes, column, _PADDING_ID + 1)
                for column in grad_patches.T
            ],
            axis=1,
        ),
        "filters": np.einsum(
            "wfk,wf->kf", patches[max_positions, row_idx[:, None]], grad_responses
        )
        * _width_mask(),
        "filter_bias": grad_responses.sum(axis=0),
        "output": pooled.T @ grad_logits,
        "output_bias": grad_logits.sum(axis=0),
    }


def init_model(languages: tuple[str, ...], rng: np.random.Generator) -> LanguageModel:
    mask = _width_mask()
    weights = (
        rng.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING_DIM)),
        rng.normal(0, 0.2, mask.shape) * mask,
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.1, (mask.shape[1], len(languages))),
        np.zeros(len(languages)),
    )
    return LanguageModel(languages, *(array.astype(np.float32) for array in weights))


def _train(
    texts: pa.Array, text_languages: list[str], steps: int, seed: int
) -> LanguageModel:
    """Train with Adam on class-balanced random windows, truncating about half to simulate short texts."""
    rng = np.random.default_rng(seed)
    languages, labels = np.unique(text_languages, return_inverse=True)
    model = init_model(tuple(languages.tolist()), rng)
    byte_codes, offsets = _to_byte_codes(texts)
    sampling_probs = 1 / (len(languages) * np.bincount(labels)[labels])
    moments: dict[str, tuple] = {}
    for step, text_idx in enumerate(
        rng.choice(len(labels), (steps, _BATCH_SIZE), p=sampling_probs), 1
    ):
        lengths = offsets[text_idx + 1] - offsets[text_idx]
        sizes = np.minimum(
            lengths,
            np.minimum(rng.integers(12, 2 * WINDOW_BYTES, _BATCH_SIZE), WINDOW_BYTES),
        )
        windows = _extract_windows(
            byte_codes, offsets[text_idx] + rng.integers(0, lengths - sizes + 1), sizes
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            model, windows, labels[text_idx]
        ).items():
            exp_avg, exp_avg_sq = moments.get(name, (0, 0))
            exp_avg, exp_avg_sq = moments[name] = (
                0.9 * exp_avg + 0.1 * gradient,
                0.99 * exp_avg_sq + 0.01 * gradient**2,
            )
            getattr(model, name)[...] -= (
                step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
            )
    return model


def sample_training_windows(
    labelled_df: DataFrame, sample_rows: int, num_windows: int, seed: int = 0
) -> DataFrame:
    """Return about ``num_windows`` random ``text`` windows from a sample of the texts, balanced by ``lang``."""
    typed_df = labelled_df.select(
        "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")
    )
    valid_df = typed_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).withColumn("text", to_utf8_bytes())
    num_languages = max(typed_df.select("lang").dropna().distinct().count(), 1)
    sampled_df = sample_per_class(
        valid_df, "lang", max(sample_rows // num_languages, _MIN_TEXTS_PER_LANGUAGE)
    )
    quotas_df = sampled_df.withColumn(
        "share",
        F.ceil(
            num_windows / num_languages / F.count("*").over(Window.partitionBy("lang"))
        ),
    )
    max_offset = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0))

    def sample_window(window_idx: Column) -> Column:
        start = (
            F.pmod(F.xxhash64(F.lit(seed), "doc_id", window_idx), max_offset + 1) + 1
        )
        return F.substr("text", start.cast("int"), F.lit(WINDOW_BYTES))

    return quotas_df.select(
        "lang",
        F.explode(F.transform(F.sequence(F.lit(1), "share"), sample_window)).alias(
            "text"
        ),
    )


def fit_language_model(
    labelled_df: DataFrame, sample_rows: int = 8000, steps: int = 800, seed: int = 0
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a bounded sample of labelled documents.

    ``sample_rows`` is split evenly across all languages, with a quota of at least 16 texts each.
    Executors sample enough windows for ``steps`` steps from anywhere in these texts. Rows with no
    language or no letters are ignored; if no rows remain, the model has no languages.
    """
    windows_df = sample_training_windows(
        labelled_df, sample_rows, steps * _BATCH_SIZE, seed
    )
    sample = windows_df.toArrow().sort_by(
        [("lang", "ascending"), ("text", "ascending")]
    )
    if not sample.num_rows:
        return init_model((), np.random.default_rng(seed))
    return _train(
        sample["text"].combine_chunks(), sample["lang"].to_pylist(), steps, seed
    )


@shields_columns
def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Each row is classified from its text alone,
    without a shuffle, and empty input returns an empty DataFrame. A task needs 4 bytes of memory per
    byte of its longest text, plus one more for every eight languages.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def predict(texts: pa.Array, has_letter: pa.Array) -> dict[str, np.ndarray]:
        probs = model.probabilities(texts)
        is_valid = has_letter.to_numpy(zero_copy_only=False)
        return {
            "lang_pred": np.where(
                is_valid, np.array(model.languages)[probs.argmax(axis=1)], UNDETERMINED
            ),
            "score": np.where(is_valid, probs.max(axis=1), 0.0),
        }

    has_letter = F.coalesce(F.col("text").cast("string").rlike(_LETTER), F.lit(False))
    return with_text_columns(
        docs, predict, "lang_pred string, score double", has_letter
    )
