"""Predicts ordinal quality grades by cumulative-link (proportional odds) regression on hashed text features.

A single weight vector gives each text a latent score, and P(grade >= k) = sigmoid(score - threshold k).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopwright.llm.arrays import (
    Ragged,
    row_hashes,
    splitmix64,
    hash_to_slots,
    split_words,
)
from shopwright.llm.linear import minimise_with_adagrad, sigmoid, sample_training_data
from shopwright.llm.tasks import map_text_batches

TABLE_BITS = 16

# Smoothing term added to each text's word count, so that a few words cannot determine a grade.
_PRIOR_WORDS = 10


@dataclass(frozen=True)
class GradeModel:
    """Ordinal model with ascending `grades`, shared `weights`, and ascending `thresholds` between adjacent grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit_grade_model(
    docs: DataFrame, ratings: DataFrame, max_rows: int = 10_000, ridge: float = 0.003
) -> GradeModel:
    """Train on the full texts of up to `max_rows` documents from `sample_training_data`, with `label` as the grade.

    Supports any number of numeric grades. The fit maximises the likelihood under a normal prior of precision `ridge`
    on the weights. If only one grade occurs, the model always predicts it; with no ratings, it always predicts 0.
    """

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        words, features = _extract_word_features(texts)
        pairs, counts = np.unique((words.owners() << 32) | features, return_counts=True)
        lengths = np.bincount(pairs >> 32, minlength=len(texts))
        frequencies = counts / np.repeat(words.lengths + _PRIOR_WORDS, lengths)
        return [
            Ragged.from_lengths(values, lengths).to_lists()
            for values in (pairs.astype(np.int32), frequencies)
        ]

    sample = map_text_batches(
        sample_training_data(docs, ratings, max_rows),
        "features array<int>, shares array<float>",
        vectorize,
    )
    examples = sample.drop("text").toArrow()
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    n_features = 1 << TABLE_BITS
    if len(grades) < 2:
        return GradeModel(np.array([grades.sum()]), np.zeros(n_features), np.zeros(0))
    features = Ragged.from_lists(examples["features"])
    frequencies = Ragged.from_lists(examples["shares"])
    rank_order = np.argsort(examples["rank"].to_numpy())

    # Parameter layout: the weights, the first threshold, then the gaps between thresholds (constrained to be positive).
    def compute_gradient(
        parameters: np.ndarray, batch_indices: np.ndarray
    ) -> np.ndarray:
        rows = rank_order[batch_indices]
        weights = parameters[:n_features]
        batch = features.take(rows)
        values = frequencies.take(rows).values
        level = levels[rows]
        thresholds = np.concatenate(
            [[-np.inf], np.cumsum(parameters[n_features:]), [np.inf]]
        )
        scores = batch.sums(weights[batch.values] * values)
        p_at_least = sigmoid(scores - thresholds[level])
        p_above = sigmoid(scores - thresholds[level + 1])
        gap_term = 1 / np.expm1(
            np.minimum(thresholds[level + 1] - thresholds[level], 50)
        )
        threshold_grad = np.bincount(level, 1 - p_at_least + gap_term, len(thresholds))
        threshold_grad -= np.bincount(level + 1, p_above + gap_term, len(thresholds))
        weight_grad = np.bincount(
            batch.values,
            values * np.repeat(p_at_least + p_above - 1, batch.lengths),
            n_features,
        )
        gap_grad = np.cumsum(threshold_grad[-2:0:-1])[::-1]
        return np.append(
            weight_grad / len(rows) + ridge * weights / len(levels),
            gap_grad / len(rows),
        )

    grade_cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    initial_params = np.append(
        np.zeros(n_features), np.diff(np.log(grade_cdf / (1 - grade_cdf)), prepend=0)
    )
    lower_bounds = np.append(
        np.full(n_features + 1, -np.inf), np.full(len(grades) - 2, 0.01)
    )
    fitted = minimise_with_adagrad(
        compute_gradient,
        initial_params,
        len(levels),
        rate=1.0,
        lowest=lower_bounds,
        batch_rows=256,
    )
    return GradeModel(grades, fitted[:n_features], np.cumsum(fitted[n_features:]))


def score_grades(
    docs: DataFrame, model: GradeModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add each text's `expected_grade`, its `tail_probability` P(grade >= `min_grade`), and a `kept` flag.

    A row is kept if its tail probability is at least `min_probability`. Only the text is used, so duplicate rows get
    the same scores. Null texts and texts without words have a latent score of 0, so their predictions depend only on
    the thresholds; they are never kept.
    """

    def score_batch(texts: pa.Array) -> tuple:
        words, features = _extract_word_features(texts)
        scores = words.sums(model.weights[features].sum(axis=0)) / (
            words.lengths + _PRIOR_WORDS
        )
        tail_probs = sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], model.thresholds, [np.inf]])
        )
        tail_prob = tail_probs[:, np.searchsorted(model.grades, min_grade)]
        return (
            -np.diff(tail_probs, axis=1) @ model.grades,
            tail_prob,
            (tail_prob >= min_probability) & (words.lengths > 0),
        )

    return map_text_batches(
        docs,
        "expected_grade double, tail_probability double, kept boolean",
        score_batch,
    )


def _extract_word_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's words and a matrix of hashed feature indices with one column per word.

    The features are the word itself, its byte prefix and suffixes, its length, and the distance to its previous
    occurrence in the text.
    """
    words, vocabulary = split_words(texts)
    word_bytes = Ragged.from_bytes(vocabulary)
    positions = word_bytes.places()
    from_end = np.repeat(word_bytes.lengths, word_bytes.lengths) - positions
    substrings = (
        word_bytes,
        word_bytes.where(positions < 5),
        word_bytes.where(from_end <= 3),
        word_bytes.where(from_end <= 1),
    )
    feature_hashes = [
        *map(row_hashes, substrings),
        splitmix64(np.minimum(word_bytes.lengths, 30)),
    ]

    occurrences = np.sort(
        (words.values.astype(np.int64) << 32) | np.arange(len(words.values))
    )
    distance = np.zeros(len(occurrences), np.int64)
    distance[occurrences[1:].astype(np.int32)] = np.diff(occurrences)
    recency = np.frexp(
        np.where(distance <= np.minimum(words.places(), 63), distance, 0)
    )[1]

    word_features = [
        hash_to_slots(hashes + np.uint64(i + 1), TABLE_BITS)[words.values]
        for i, hashes in enumerate(feature_hashes)
    ]
    return words, np.stack(
        [*word_features, hash_to_slots(splitmix64(recency), TABLE_BITS)]
    )
