"""Toxicity classifier trained to be invariant to the identity terms in a sentence.

The model is a logistic regression on hashed words and character n-grams, with counterfactual logit pairing (Garg et
al., 2019). Weights are non-negative and there is no length normalization, so benign text cannot dilute toxic content.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.arrays import Ragged, hash_ngrams
from shopwright.llm.linear import minimise_with_adagrad, sigmoid, sample_training_data
from shopwright.llm.scripts import extract_letter_words, build_script_table
from shopwright.llm.tasks import map_text_batches, sum_partition_arrays

# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "mexican",
        "chinese",
        "indian",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)
NGRAM_ORDERS = (4, 5, 6)
TABLE_BITS = 22

# Cap term frequency per text: further occurrences add little signal and would favour long texts.
_USES_PER_WORD, _USES_PER_FEATURE = 2, 4
# Minimum ratio of a feature's frequency in toxic texts to its frequency in non-toxic texts.
_MIN_LIFT = 3
# G-test critical value for a p-value of about 1e-5.
_SIGNIFICANCE_THRESHOLD = 20
_SENTENCE_END = r"[.!?\n]+"


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed `features` that indicate toxicity, their `weights`, and the `bias` (the logit when none are present)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    fairness_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = 20_000,
    max_features: int = 4096,
    l1_weight: float = 1.0,
) -> ToxicityModel:
    """Fit the classifier on the full text of up to `max_rows` sampled documents. `label` is 1 if toxic, else 0.

    Feature counts per label are computed on the executors, and the `max_features` most informative are selected. The
    objective is the log loss, plus `fairness_weight` times the mean squared logit difference over up to `max_rows`
    counterfactual pairs from the sample, plus an L1 penalty. The penalty is `l1_weight` for a feature at the
    significance threshold and lower for more significant ones. With no toxic examples, or no labels at all, every
    text scores below 0.5.
    """
    sample = sample_training_data(docs, labels, max_rows)
    script_table = build_script_table()
    features, g_stats = _select_features_by_g_test(sample, script_table, max_features)
    examples = (
        _with_features(sample, script_table, features)
        .drop("text")
        .toArrow()
        .sort_by("rank")
    )
    doc_features = Ragged.from_lists(examples["features"])
    is_toxic = examples["label"].to_numpy() > 0
    prior_logit = np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1))
    if not len(features):
        return ToxicityModel(features, np.zeros(0), prior_logit)

    counterfactuals = (
        generate_counterfactuals(sample, identity_terms)
        .orderBy(F.xxhash64("text", "swapped"))
        .limit(max_rows)
    )
    originals = _with_features(
        counterfactuals.repartition("text", "swapped"), script_table, features
    )
    pairs = _with_features(
        originals.selectExpr("features AS original", "swapped AS text"),
        script_table,
        features,
    )
    original_features, swapped_features = map(
        Ragged.from_lists, pairs.select("original", "features").toArrow().columns
    )
    l1_penalties = (
        l1_weight * (_SIGNIFICANCE_THRESHOLD / g_stats) ** 2 / len(doc_features)
    )

    def sum_by_feature(rows: Ragged, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows.values, np.repeat(row_values, rows.lengths), len(features)
        )

    def compute_gradient(params: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        weights = params[:-1]
        batch = doc_features.take(row_indices)
        errors = (
            sigmoid(batch.sums(weights[batch.values]) + params[-1])
            - is_toxic[row_indices]
        ) / len(row_indices)
        logit_diffs = (
            original_features.sums(weights[original_features.values])
            - swapped_features.sums(weights[swapped_features.values])
        ) / max(len(original_features), 1)
        pairing_grad = (
            2
            * fairness_weight
            * (
                sum_by_feature(original_features, logit_diffs)
                - sum_by_feature(swapped_features, logit_diffs)
            )
        )
        return np.append(
            sum_by_feature(batch, errors) + pairing_grad + l1_penalties, errors.sum()
        )

    initial_params = np.append(np.zeros(len(features)), prior_logit)
    fitted_params = minimise_with_adagrad(
        compute_gradient,
        initial_params,
        len(doc_features),
        rate=1.0,
        lowest=np.append(initial_params[:-1], -np.inf),
    )
    nonzero_indices = np.flatnonzero(fitted_params[:-1])
    return ToxicityModel(
        features[nonzero_indices], fitted_params[nonzero_indices], fitted_params[-1]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the toxicity probability, and `predicted`, which is 1 if the score is at least 0.5 and else 0.

    Scores depend only on the text, so duplicate rows score the same. Null or empty text gets the minimum score.
    """
    extract_features = _make_feature_extractor(build_script_table(), model.features)

    def score_batch(texts: pa.Array) -> tuple:
        doc_features = extract_features(texts)
        probabilities = sigmoid(
            doc_features.sums(model.weights[doc_features.values]) + model.bias
        )
        return probabilities, probabilities >= 0.5

    return map_text_batches(docs, "score double, predicted int", score_batch)


def generate_counterfactuals(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each distinct lowercased sentence with an identity term (`text`) with every substitution (`swapped`)."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    substitute_map = F.create_map(
        *(F.lit(part) for entry in substitutes.items() for part in entry)
    )
    any_term_pattern = rf"(?U)\b(?:{'|'.join(map(re.escape, substitutes))})\b"
    sentences = docs.select(
        F.explode(F.split(F.lower("text"), _SENTENCE_END)).alias("text")
    )
    mentions = sentences.withColumn(
        "term", F.explode(F.regexp_extract_all("text", F.lit(any_term_pattern), 0))
    ).distinct()
    term_pattern = F.concat(F.lit(r"(?U)\b\Q"), "term", F.lit(r"\E\b"))
    substitutions = mentions.withColumn(
        "other", F.explode(substitute_map[F.col("term")])
    )
    return substitutions.select(
        "text", F.regexp_replace("text", term_pattern, F.col("other")).alias("swapped")
    )


def _select_features_by_g_test(
    sample: DataFrame, script_table: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most strongly associated with toxic texts by the G-test, and their G statistics."""

    def count_features(acc: np.ndarray, blocks: Iterator[pa.RecordBatch]) -> None:
        for block in blocks:
            parsed = extract_letter_words(block["text"], script_table)
            doc_features = _collect_text_features(
                parsed.words, hash_ngrams(parsed.vocabulary, NGRAM_ORDERS, TABLE_BITS)
            )
            labels = (block["label"].to_numpy() > 0).astype(np.int32)
            np.add.at(
                acc.ravel(),
                2 * doc_features.values + np.repeat(labels, doc_features.lengths),
                np.int32(1),
            )

    counts = sum_partition_arrays(
        sample, (1 << TABLE_BITS, 2), np.int32, count_features
    )
    class_priors = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    features = np.flatnonzero(counts[:, 1] > 1)
    observed = counts[features] + class_priors
    lifts = observed / (observed.sum(axis=1, keepdims=True) * class_priors)
    g_stats = 2 * (observed * np.log(lifts)).sum(axis=1)
    exceeds_min_lift = lifts[:, 1] > _MIN_LIFT * lifts[:, 0]
    ranked = np.argsort(-g_stats, kind="stable")
    selected = ranked[exceeds_min_lift[ranked]][:max_features]
    return features[selected], g_stats[selected]


def _collect_text_features(words: Ragged, features_by_word: Ragged) -> Ragged:
    """Return each text's features, capping the number of occurrences per word and per feature."""
    words_with_features = words.where(
        features_by_word.lengths[words.values] > 0
    ).distinct(_USES_PER_WORD)
    features = features_by_word.take(words_with_features.values)
    return Ragged(
        features.values, features.offsets[words_with_features.offsets]
    ).distinct(_USES_PER_FEATURE)


def _make_feature_extractor(
    script_table: np.ndarray, features: np.ndarray
) -> Callable[[pa.Array], Ragged]:
    """Return a function that maps each text in a batch to the indices of the `features` it contains."""

    def extract_features(texts: pa.Array) -> Ragged:
        index_by_hash = np.full(1 << TABLE_BITS, -1, np.int32)
        index_by_hash[features] = np.arange(len(features))
        parsed = extract_letter_words(texts, script_table)
        ngrams = hash_ngrams(parsed.vocabulary, NGRAM_ORDERS, TABLE_BITS)
        feature_indices = index_by_hash[ngrams.values]
        return _collect_text_features(
            parsed.words,
            Ragged(feature_indices, ngrams.offsets).where(feature_indices >= 0),
        )

    return extract_features


def _with_features(
    df: DataFrame, script_table: np.ndarray, features: np.ndarray
) -> DataFrame:
    extract_features = _make_feature_extractor(script_table, features)
    return map_text_batches(
        df, "features array<int>", lambda texts: [extract_features(texts).to_lists()]
    )
