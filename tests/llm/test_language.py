"""Test language span identification on synthetic languages and the sample documents."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from shopwright.llm import queries
from shopwright.llm.arrays import Ragged
from shopwright.llm.corpus import read_table
from shopwright.llm.language import (
    viterbi_decode_spans,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from shopwright.llm.scripts import extract_letter_words, build_script_table
from tests.llm.support import assert_extra_columns_preserved, index_by_id, generate_text
from tests.support.inspect import multiset, collect_rows


def test_viterbi_decoding_matches_brute_force():
    word_indices = Ragged.from_lengths(np.arange(40), [5, 0, 1, 7, 2, 7, 6, 0, 6, 6, 0])
    scores = 3 * np.random.default_rng(1).normal(size=(3, 40))
    starts, languages = viterbi_decode_spans(scores, word_indices, penalty=2.0)
    labels = np.repeat(languages, np.diff(starts, append=40))

    def score_path(path, indices):
        return scores[list(path), indices].sum() - 2.0 * sum(
            a != b for a, b in pairwise(path)
        )

    for indices in (
        word_indices[doc_index] for doc_index in np.flatnonzero(word_indices.lengths)
    ):
        assert score_path(labels[indices], indices) == max(
            score_path(path, indices) for path in product(range(3), repeat=len(indices))
        )


def test_words_split_at_script_boundaries_and_keep_combining_marks():
    text = "🙂İé̂x,1 ́ abcдом中文"
    word_spans = extract_letter_words(pa.array(["", text]), build_script_table())
    assert [
        text[start:end]
        for start, end in zip(word_spans.starts, word_spans.ends, strict=True)
    ] == [*("İé̂x", "abc", "дом", "中文")]


def test_segments_mixed_text_and_restricts_languages_by_script(frame, texts):
    training_docs = frame(
        "text STRING, lang STRING",
        (generate_text(1, 500), "aa"),
        (generate_text(2, 500, "bb"), "bb"),
        ("дом мир", "cc"),
    )
    aa_text = generate_text(3, 30)
    bb_text = generate_text(4, 10, "bb")
    inputs = [
        f"{aa_text}. {bb_text}!",
        f"{aa_text} öl {aa_text}",
        f"{aa_text} юг {aa_text}",
        "γεια σου",
    ]
    predictions = index_by_id(
        identify_languages(texts(*inputs), fit_language_model(training_docs))
    )
    spans = [
        [(text[start:end], lang) for start, end, lang in predictions[n].spans]
        for n, text in enumerate(inputs)
    ]
    assert spans[0] == [(aa_text, "aa"), (bb_text, "bb")]
    assert spans[1] == [(inputs[1], "aa")]
    assert spans[2] == [(aa_text, "aa"), ("юг", "cc"), (aa_text, "aa")]
    assert (predictions[0].lang_pred, predictions[0].score) == (
        "aa",
        pytest.approx(len(aa_text) / len(inputs[0]), abs=0.03),
    )
    assert (predictions[3].lang_pred, predictions[3].score) == ("aa", 0)


def test_identifies_language_of_held_out_documents(spark, sample):
    predictions = (
        queries.language_spans(spark, sample)
        .join(read_table(spark, sample, "documents"), "doc_id")
        .toPandas()
    )
    assert predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


def test_texts_without_letters_are_undetermined_and_dropped(odd_docs):
    model = fit_language_model(odd_docs)
    predictions = identify_languages(odd_docs, model)
    undetermined = [(doc_id, "und") for doc_id in (1, 2, 3, 7)]
    assert collect_rows(predictions, "doc_id", "lang_pred") == multiset(
        *undetermined, (4, "aa"), (5, "bb"), (5, "bb"), (None, "aa")
    )
    assert_extra_columns_preserved(predictions.toPandas(), "score", "spans")
    assert collect_rows(filter_by_language_score(odd_docs, model)) == collect_rows(
        odd_docs.where("doc_id IN (4, 5) OR doc_id IS NULL")
    )


def test_predicts_undetermined_without_training_data(odd_docs):
    model = fit_language_model(odd_docs.limit(0))
    assert set(
        collect_rows(identify_languages(odd_docs, model), "lang_pred", "score")
    ) == {("und", 0)}
    assert identify_languages(odd_docs.limit(0), model).isEmpty()
