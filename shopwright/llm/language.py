"""Span-level language identification: filter candidate languages by script, then label spans by Viterbi decoding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.arrays import Ragged, hash_ngrams
from shopwright.llm.corpus import pack_row, unpack_row
from shopwright.llm.scripts import (
    SCRIPT_CODES,
    extract_letter_words,
    build_script_table,
)
from shopwright.llm.tasks import map_text_batches, sum_partition_arrays, sanitized_text

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
TABLE_BITS = 17
# The model is broadcast. At 512 KB per language, this allows up to 2,048 languages.
MAX_MODEL_BYTES = 1 << 30

_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
_BACKGROUND_SHARE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios for hashed n-grams, and the scripts each language is written in."""

    languages: list[str]
    evidence: np.ndarray
    uses_script: np.ndarray
    scripts: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, min_script_share: float = 0.02
) -> LanguageModel:
    """Fit a model on n-gram and script counts from the full `text` of every row whose `lang` is neither null nor `und`.

    A language uses a script if at least `min_script_share` of its words are in it. Languages with no letters are skipped.
    """
    training_docs = labelled_docs.where(F.col("lang") != UNDETERMINED).select(
        sanitized_text(), "lang"
    )
    max_languages = MAX_MODEL_BYTES // (4 << TABLE_BITS)
    languages = sorted(
        row.lang
        for row in training_docs.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"a model of more than {max_languages} languages is too large to broadcast"
        )
    scripts = build_script_table()

    def accumulate_counts(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                tokens = extract_letter_words(
                    batch["text"].filter(pc.equal(batch["lang"], language)), scripts
                )
                word_counts = np.bincount(
                    tokens.words.values, minlength=len(tokens.vocabulary)
                )
                ngrams = hash_ngrams(tokens.vocabulary, NGRAM_ORDERS, TABLE_BITS)
                row = table[languages.index(language)]
                np.add.at(
                    row, _get_word_scripts(tokens.vocabulary, scripts), word_counts
                )
                np.add.at(
                    row,
                    SCRIPT_CODES + ngrams.values,
                    np.repeat(word_counts, ngrams.lengths),
                )

    counts = sum_partition_arrays(
        training_docs,
        (len(languages), SCRIPT_CODES + (1 << TABLE_BITS)),
        np.int64,
        accumulate_counts,
    )
    trained_ids = np.flatnonzero(counts.any(axis=1))
    script_counts = counts[trained_ids, :SCRIPT_CODES]
    ngram_counts = counts[trained_ids, SCRIPT_CODES:]
    ngram_probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    background = _BACKGROUND_SHARE * ngram_probs.max(axis=0, initial=0) + len(
        trained_ids
    ) / max(ngram_counts.sum(), 1)
    # Overlapping n-grams carry redundant information, so scale down their sum to avoid overcounting.
    log_ratios = np.log1p(ngram_probs / background) / len(NGRAM_ORDERS)
    uses_script = script_counts >= min_script_share * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        [languages[index] for index in trained_ids],
        log_ratios.astype(np.float32),
        uses_script,
        scripts,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add each text's `spans` (`start`, `end`, `lang`), its primary language `lang_pred` and a `score` from 0 to 1.

    A word can only be assigned a language that uses its script. Labels maximise the total word log-likelihood, minus
    `switch_penalty` per language switch. Span offsets are zero-based, end-exclusive code point positions. The primary
    language has the most letters, and the score is its share of all letters, with each span weighted by confidence.

    Null texts and texts without letters get `und`, score 0 and no spans, as do all texts if the model is empty. Words
    in a script that no language uses are merged into the surrounding span and lower the score. Ties go to the language
    that sorts first. The result depends only on the text, so duplicate rows get the same result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))
    return map_text_batches(
        docs,
        _SCHEMA,
        lambda texts: _identify_batch(
            texts, LanguageModel(**model_bc.value), switch_penalty
        ),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows whose text is in one of the model's languages and scores at least `min_score`."""
    predictions = identify_languages(docs.select(pack_row(docs), "text"), model)
    return unpack_row(
        predictions.where(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        )
    )


def viterbi_decode_spans(
    scores: np.ndarray, texts: Ragged, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run batched Viterbi decoding on `texts` and return the first word index and language of each span, in order.

    `scores` has one row per language and one column per word.
    """
    sort_order = np.argsort(-texts.lengths, kind="stable")
    step_sizes = np.bincount(texts.places())
    step_offsets = np.cumsum(step_sizes) - step_sizes
    # Pack words by position, longest text first, so each step is a contiguous slice aligned with the previous step.
    packed_indices = step_offsets[texts.places()] + np.repeat(
        np.argsort(sort_order), texts.lengths
    )
    forward = np.empty(scores.shape)
    forward[:, packed_indices] = scores
    for prev_offset, offset, count in zip(
        step_offsets.tolist(),
        step_offsets[1:].tolist(),
        step_sizes[1:].tolist(),
        strict=False,
    ):
        previous = forward[:, prev_offset : prev_offset + count]
        forward[:, offset : offset + count] += np.maximum(
            previous, previous.max(axis=0) - penalty
        )
    forward = forward[:, packed_indices]

    # Backtrack: a span starts just after the last word where its language trailed the best by more than the penalty.
    is_trailing = forward < forward.max(axis=0) - penalty
    span_starts = np.maximum.accumulate(
        np.roll(is_trailing, 1, axis=1)
        * np.arange(len(packed_indices), dtype=np.int32),
        axis=1,
    )
    labels = np.full(len(packed_indices), -1)
    first, end = texts.offsets[:-1], texts.offsets[1:]
    while (unfinished := end > first).any():
        first = first[unfinished]
        last = end[unfinished] - 1
        language = forward[:, last].argmax(axis=0)
        end = np.maximum(span_starts[language, last], first)
        labels[end] = language
    return np.flatnonzero(labels >= 0), labels[labels >= 0]


def _get_word_scripts(vocabulary: Ragged, scripts: np.ndarray) -> np.ndarray:
    return scripts[vocabulary.values[vocabulary.offsets[:-1]]]


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> tuple:
    tokens = extract_letter_words(texts, model.scripts)
    words = tokens.words
    if not model.languages or not len(tokens.vocabulary):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)

    ngrams = hash_ngrams(tokens.vocabulary, NGRAM_ORDERS, TABLE_BITS)
    candidates = model.uses_script[
        :, _get_word_scripts(tokens.vocabulary, model.scripts)
    ]
    # Log-likelihood ratios are non-negative, so this default is worse than switching to a candidate language and back.
    scores = np.full(candidates.shape, -3 * penalty - 1, np.float32)
    for language in np.flatnonzero(candidates.any(axis=1)):
        np.copyto(
            scores[language],
            ngrams.sums(model.evidence[language][ngrams.values]),
            where=candidates[language],
        )
    scores = scores[:, words.values]
    starts, languages = viterbi_decode_spans(scores, words, penalty)

    span_scores = np.add.reduceat(scores, starts, axis=1, dtype=np.float64)
    confidence = np.exp(
        span_scores[languages, np.arange(len(starts))]
        - np.logaddexp.reduce(span_scores, axis=0)
    )
    word_lengths = tokens.ends - tokens.starts
    known_script_letters = np.add.reduceat(
        word_lengths * candidates.any(axis=0)[words.values], starts
    )
    spans = Ragged(starts, np.searchsorted(starts, words.offsets))
    weighted_letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        weighted_letters, (spans.owners(), languages), known_script_letters * confidence
    )

    names = pa.array([*model.languages, UNDETERMINED])
    ends = tokens.ends[np.append(starts[1:], len(word_lengths)) - 1]
    labelled_spans = pa.StructArray.from_arrays(
        [tokens.starts[starts], ends, names.take(languages)], ["start", "end", "lang"]
    )
    return (
        names.take(
            np.where(
                words.lengths > 0, weighted_letters.argmax(axis=1), len(model.languages)
            )
        ),
        np.minimum(
            weighted_letters.max(axis=1) / np.maximum(words.sums(word_lengths), 1), 1
        ),
        pa.ListArray.from_arrays(pa.array(spans.offsets, pa.int32()), labelled_spans),
    )
