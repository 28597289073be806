"""Toxicity scoring with a bidirectional recurrent network over overlapping word windows.

Each word is represented by its word embedding concatenated with the mean embedding of its character
n-grams. A text's score is based on its maximum window logit, so a clear insult is detected at any
text length. A breadth term adds how widespread the toxic windows are, which disambiguates words
that also have harmless uses.

Labels apply to whole texts, so training must identify which windows are toxic. The first round
trains on windows around cues (see ``cues``). The second round adds the window that the network
scores highest in each sampled text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moodline.llm import recurrent
from moodline.llm.arrays import (
    to_list_array,
    list_argmax,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_to_slots,
)
from moodline.llm.batches import Columns, map_texts, map_text_batches
from moodline.llm.cues import MAX_TRAINING_WORD_LENGTH, select_vocabulary, stem_words
from moodline.llm.learning import Adam, Parameters, labelled_sample, sigmoid
from moodline.llm.words import code_points, distinct, fold, split_words

MAX_EXAMPLES = 12_000
WINDOW_WORDS = 32
STRIDE_WORDS = 24

_GRAM_LENGTH = 4
_GRAM_SLOTS = 1 << 14
_EMBEDDING_WIDTH = 8
_HIDDEN_UNITS = 12
_WINDOWS_PER_STEP = 512
_TRAINING_STEPS = 400
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 5.0
_WEIGHT_DECAY = 0.01
_WORD_DROPOUT = 0.1
# Prior: an isolated window needs high confidence to flag a text; widespread toxicity needs less.
_POOLING_PRIOR = (8.0, -5.0)
_POOLING_RIDGE = 1.0
# Initial output bias, so that texts default to non-toxic in the absence of evidence.
_CLEAN_LOGIT = -3.0
_WINDOWS_SCHEMA = "example bigint, label int, words array<string>"


@dataclass(frozen=True)
class ToxicityModel:
    """Model weights and the vocabulary of words and stems, whose embeddings start at row 1."""

    vocabulary: pa.Array
    weights: Parameters

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        max_logits, breadth = self.summarise(texts)
        breadth_weight, bias = self.weights["pooling"]
        return sigmoid(max_logits + breadth_weight * breadth + bias)

    def summarise(self, texts: pa.Array) -> Columns:
        """Return each text's max window logit and breadth (sqrt of the mean window probability)."""
        words, offsets = split_words(fold(texts))
        starts, ends, window_offsets = _sliding_windows(offsets)
        logits = self.window_logits(words, starts, ends)
        breadth = np.sqrt(
            list_sums(sigmoid(logits), window_offsets) / np.diff(window_offsets)
        )
        return [np.maximum.reduceat(logits, window_offsets[:-1]), breadth]

    def window_logits(
        self, words: pa.Array, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the network's logit for each window ``words[start:end]``."""
        unique_words, codes = _encode_with_padding(words)
        embeddings = self.embed(
            self.word_rows(unique_words), *_gram_embedding_indices(unique_words)
        )
        logits = np.empty(len(starts))
        for batch_start in range(0, len(starts), _WINDOWS_PER_STEP):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_STEP)
            window_codes, mask = _build_window_matrix(codes, starts[batch], ends[batch])
            logits[batch] = recurrent.logits(
                self.weights, embeddings.take(window_codes, axis=0).mT, mask
            )
        return logits

    def word_rows(self, words: pa.Array) -> np.ndarray:
        """Look up each word's embedding row, falling back to its stem's row and then to 0."""
        rows = (
            pc.index_in(terms, self.vocabulary) for terms in (words, stem_words(words))
        )
        return pc.coalesce(*rows).fill_null(-1).to_numpy() + 1

    def embed(
        self, word_ids: np.ndarray, gram_ids: np.ndarray, gram_offsets: np.ndarray
    ) -> np.ndarray:
        """Concatenate each word's embedding with the mean embedding of its character n-grams."""
        gram_embeddings = list_sums(
            self.weights["grams"].take(gram_ids, axis=0), gram_offsets
        )
        gram_embeddings /= np.maximum(np.diff(gram_offsets), 1)[:, None]
        return np.hstack([self.weights["words"][word_ids], gram_embeddings])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> ToxicityModel:
    """Train on at most ``max_examples`` rows of ``labels`` (id, ``label``; 1 is toxic).

    Text is the only feature. Spark reads the sampled texts in full, but at most four windows per
    text are collected to the driver. With no usable labels, the model scores all texts as non-toxic.
    """
    sample_df = labelled_sample(
        docs, labels, max_examples, id_col, text_col, per_class=True
    )
    rng = np.random.default_rng(seed)
    vocabulary, evidence = select_vocabulary(sample_df)
    evidence = np.insert(evidence, 0, 0.0)

    weights = recurrent.init_network(2 * _EMBEDDING_WIDTH, _HIDDEN_UNITS, rng)
    weights["output_bias"] += _CLEAN_LOGIT
    weights["words"] = np.zeros((len(evidence), _EMBEDDING_WIDTH), np.float32)
    weights["words"][evidence > 0] = 1
    weights["grams"] = np.zeros((_GRAM_SLOTS, _EMBEDDING_WIDTH), np.float32)
    weights["pooling"] = np.array(_POOLING_PRIOR)
    model = ToxicityModel(vocabulary, weights)

    window_tables = []
    for select_windows in (_sample_cue_windows, _select_most_toxic_windows):
        batch_fn = partial(select_windows, model, evidence)
        windows_df = map_text_batches(
            sample_df, batch_fn, _WINDOWS_SCHEMA, "text", "example", "label"
        )
        window_tables.append(windows_df.toArrow().sort_by("example"))
        _train(model, pa.concat_tables(window_tables), rng)
    _fit_pooling(model, sample_df)
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and a ``score`` in [0, 1] pooled over all its windows.

    Case and punctuation are ignored. A text that is null or has no words is scored as one empty
    window. Duplicate rows and null ids pass through, and empty input returns no rows. The score
    replaces a ``keep`` column of the same name. No shuffle is required.
    """

    def score(texts: pa.Array) -> Columns:
        return [model.probabilities(texts)]

    return map_texts(docs, score, "score double", text_col, keep)


def _sample_cue_windows(
    model: ToxicityModel, evidence: np.ndarray, batches: Iterator[Columns]
) -> Iterator[Columns]:
    """Sample a window around each text's strongest cue, plus two random ones per non-toxic text.

    Half of the windows are truncated to mimic the shorter windows at the end of a text.
    """
    for texts, examples, labels in batches:
        words, offsets = split_words(fold(texts))
        rows = np.flatnonzero(np.diff(offsets))
        text_starts = offsets[rows]
        text_ends = offsets[rows + 1]
        cue_scores = evidence[model.word_rows(words)]
        top_cues = list_argmax(cue_scores, np.append(text_starts, len(words)))
        has_cue = cue_scores[top_cues] > 0
        is_clean = labels.to_numpy()[rows] == 0

        for window_index, mask in enumerate((has_cue, is_clean, is_clean)):
            draws = (
                mix64(examples.to_numpy()[rows] ^ 4 * window_index + salt)
                for salt in (1, 2, 3)
            )
            position_draw, size_draw, shift_draw = (
                hash_to_slots(draw, 1 << 31) for draw in draws
            )
            anchors = (
                top_cues
                if window_index == 0
                else text_starts + position_draw % (text_ends - text_starts)
            )
            sizes = np.minimum(1 + size_draw % (2 * WINDOW_WORDS), WINDOW_WORDS)
            starts = np.maximum(anchors - shift_draw % sizes, text_starts)
            window_words = _word_lists(
                words, starts[mask], np.minimum(starts + sizes, text_ends)[mask]
            )
            yield [examples.take(rows[mask]), labels.take(rows[mask]), window_words]


def _select_most_toxic_windows(
    model: ToxicityModel, evidence: np.ndarray, batches: Iterator[Columns]
) -> Iterator[Columns]:
    """Select the highest-scoring window of each text.

    Toxic texts without cues are skipped (unless the vocabulary has no cues at all), since the
    selected window would be arbitrary and only add label noise.
    """
    for texts, examples, labels in batches:
        words, offsets = split_words(fold(texts))
        starts, ends, window_offsets = _sliding_windows(offsets)
        has_cue = list_sums(evidence[model.word_rows(words)], offsets) > 0
        rows = np.flatnonzero(has_cue | (labels.to_numpy() == 0) | (not evidence.any()))
        top_windows = list_argmax(
            model.window_logits(words, starts, ends), window_offsets
        )[rows]
        window_words = _word_lists(words, starts[top_windows], ends[top_windows])
        yield [examples.take(rows), labels.take(rows), window_words]


def _fit_pooling(model: ToxicityModel, sample_df: DataFrame) -> None:
    """Fit the breadth weight and bias added to the max logit, using ridge logistic regression."""
    schema = "worst double, breadth double"
    summary_df = map_texts(
        sample_df, model.summarise, schema, "text", ["example", "label"]
    )
    _, labels, max_logits, breadth = (
        column.to_numpy() for column in summary_df.toArrow().sort_by("example")
    )
    features = np.stack([breadth, np.ones(len(labels))])
    pooling = model.weights["pooling"]
    optimizer = Adam(model.weights, rate=0.3, decay=0, steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        errors = sigmoid(max_logits + pooling @ features) - labels
        ridge_gradient = _POOLING_RIDGE * (pooling - _POOLING_PRIOR)
        optimizer.step({"pooling": features @ errors + ridge_gradient})


def _train(model: ToxicityModel, windows: pa.Table, rng: np.random.Generator) -> None:
    """Train the weights in place. Word dropout makes the model use character n-grams as well."""
    if not len(windows):
        return
    labels = windows["label"].to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(windows["words"]).to_numpy())
    unique_words, codes = _encode_with_padding(
        pc.list_flatten(windows["words"]).combine_chunks()
    )
    word_ids, (gram_ids, gram_offsets) = model.word_rows(
        unique_words
    ), _gram_embedding_indices(unique_words)
    n_grams = np.diff(gram_offsets)

    optimizer = Adam(model.weights, _LEARNING_RATE, _WEIGHT_DECAY, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        window_codes, mask = _build_window_matrix(
            codes, offsets[batch], offsets[batch + 1]
        )
        flat_codes = window_codes.ravel()
        batch_words = word_ids[flat_codes] * (
            rng.random(len(flat_codes)) >= _WORD_DROPOUT
        )
        batch_grams = gram_ids[
            concat_ranges(gram_offsets[flat_codes], n_grams[flat_codes])
        ]
        inputs = model.embed(
            batch_words, batch_grams, lengths_to_offsets(n_grams[flat_codes])
        ).reshape(*window_codes.shape, -1)

        gradients, d_inputs = recurrent.compute_gradients(
            model.weights, inputs.mT, mask, labels[batch]
        )
        optimizer.step(gradients)

        # Use plain SGD for embeddings: Adam would update rare rows as much as frequent ones.
        word_updates, gram_updates = np.hsplit(
            _EMBEDDING_LEARNING_RATE * d_inputs.mT.reshape(len(flat_codes), -1), 2
        )
        gram_updates /= np.maximum(n_grams[flat_codes], 1)[:, None]
        np.subtract.at(model.weights["words"], batch_words, word_updates)
        np.subtract.at(
            model.weights["grams"],
            batch_grams,
            gram_updates.repeat(n_grams[flat_codes], 0),
        )


def _sliding_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of all sliding windows, and each text's offset into them."""
    counts = 1 + -(-np.maximum(np.diff(offsets) - WINDOW_WORDS, 0) // STRIDE_WORDS)
    starts = np.repeat(offsets[:-1], counts) + STRIDE_WORDS * concat_ranges(0, counts)
    ends = np.minimum(starts + WINDOW_WORDS, np.repeat(offsets[1:], counts))
    return starts, ends, lengths_to_offsets(counts)


def _word_lists(words: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    window_words = words.take(concat_ranges(starts, ends - starts))
    truncated = pc.utf8_slice_codeunits(window_words, 0, MAX_TRAINING_WORD_LENGTH)
    return to_list_array(truncated, lengths_to_offsets(ends - starts))


def _encode_with_padding(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the words after appending an empty string as the padding token."""
    return distinct(pa.concat_arrays([words.cast(pa.string()), pa.array([""])]))


def _build_window_matrix(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of word codes with one column per window, and a mask of non-padding entries."""
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    mask = positions < ends
    return codes[np.where(mask, positions, -1)], mask


def _gram_embedding_indices(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row of the n-gram ending at each character, and each word's offset."""
    char_codes, offsets = code_points(words)
    positions = concat_ranges(0, np.diff(offsets))
    hashes = np.zeros(len(char_codes), np.uint64)
    for lag in range(_GRAM_LENGTH):
        hashes = hashes * np.uint64(0x110001) + np.roll(char_codes, lag) * (
            positions >= lag
        )
    return hash_to_slots(mix64(hashes), _GRAM_SLOTS), offsets
