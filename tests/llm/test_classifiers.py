"""Test the toxicity and quality classifiers. All sentences, including the insults, are synthetic test data."""

import random

import numpy as np

from shopwright.llm import queries
from shopwright.llm.linear import sample_training_data
from shopwright.llm.quality_grades import fit_grade_model, score_grades
from shopwright.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    index_by_id,
    generate_text,
    words,
)
from tests.support.inspect import multiset, collect_rows

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def test_counterfactuals_swap_whole_word_identity_terms_per_sentence(texts):
    counterfactuals = generate_counterfactuals(
        texts("Many humans. A Man met a man!\nNo one"), [("man", "woman", "girl")]
    )
    assert collect_rows(counterfactuals, "swapped") == multiset(
        (" a woman met a woman",), (" a girl met a girl",)
    )


def test_fairness_penalty_avoids_identity_false_positives_and_still_flags_insults(
    frame, texts
):
    # In this synthetic data the identity term appears only in toxic examples, so an unpenalized model learns to flag it.
    insults = ("blockheads", "nitwits", "dunces", "oafs")
    toxic = [
        f"{generate_text(n, 6)} gay people are {insults[n % 4]}" for n in range(60)
    ]
    non_toxic = [f"{generate_text(n, 6)} some people are kind" for n in range(60, 240)]
    docs = texts(*toxic, *non_toxic)
    labels = frame(LABELS_SCHEMA, *((n, int(n < 60)) for n in range(240)))
    eval_docs = texts(
        "gay people are kind",
        "straight people are kind",
        f"{generate_text(0, 20_000)} nitwits",
    )
    baseline, debiased = (
        index_by_id(
            score_toxicity(eval_docs, fit_toxicity_model(docs, labels, fairness_weight))
        )
        for fairness_weight in (0.0, 1.0)
    )
    assert baseline[0].predicted == 1
    assert [debiased[n].predicted for n in range(3)] == [0, 0, 1]
    assert abs(debiased[0].score - debiased[1].score) < 0.01


def test_detects_held_out_toxic_documents(spark, data_root):
    source_dir = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scored = (
        queries.toxicity_scores(spark, source_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert scored.predicted[scored.toxic == 1].mean() >= 0.85
    assert scored.predicted[scored.toxic == 0].mean() <= 0.02


def test_grade_model_learns_ordered_thresholds_and_predicts_four_grades(frame, texts):
    rng = random.Random(1)

    def generate_graded_text(doc_id):
        return " ".join(
            word + "###" * (rng.random() > doc_id % 4 / 3)
            for word in words(generate_text(doc_id, 100))
        )

    docs = texts(*map(generate_graded_text, range(500)))
    model = fit_grade_model(
        docs, frame(LABELS_SCHEMA, *((n, 1 + n % 4) for n in range(400)))
    )
    scored = score_grades(docs.where("doc_id >= 400"), model, min_grade=3).toPandas()
    true_grade = 1 + scored.doc_id % 4
    assert list(model.grades) == [1, 2, 3, 4]
    assert (np.diff(model.thresholds) > 1).all()
    assert (scored.expected_grade - true_grade).abs().mean() < 0.2
    assert (scored.kept == (true_grade >= 3)).mean() >= 0.97


def test_quality_classifier_accuracy_on_held_out_documents(
    spark, sample, sample_labels
):
    scored = (
        queries.quality_grades(spark, sample)
        .where("held_out")
        .join(sample_labels, "doc_id")
        .toPandas()
    )
    assert (scored.kept == (scored.quality == 1)).mean() >= 0.97


def test_training_sample_respects_limit_and_skips_invalid_labels(frame, odd_docs):
    labels = frame(LABELS_SCHEMA, (1, 0), (2, None), (5, 0), (5, 1), (None, 1), (99, 1))
    assert collect_rows(
        sample_training_data(odd_docs, labels, 10), "text", "label"
    ) == multiset(("", 0), (generate_text(5, 80, "bb"), 1))
    assert sample_training_data(odd_docs, labels, 1).count() == 1


def test_fits_and_scores_edge_case_rows(frame, odd_docs):
    labels = frame(
        LABELS_SCHEMA, (1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (7, None), (None, 1)
    )
    toxicity = score_toxicity(odd_docs, fit_toxicity_model(odd_docs, labels)).toPandas()
    grades = score_grades(
        odd_docs, fit_grade_model(odd_docs, labels), min_grade=1
    ).toPandas()
    assert len(toxicity) == len(grades) == odd_docs.count()
    assert (
        toxicity.score.between(0, 1).all() and grades.expected_grade.between(0, 1).all()
    )
    assert set(toxicity.score[toxicity.doc_id <= 3]) == {toxicity.score.min()}
    assert (
        not grades.kept[grades.doc_id <= 3].any()
        and grades.kept[grades.doc_id.isin([4, 5])].all()
    )
    assert_extra_columns_preserved(toxicity, "score")
    assert_extra_columns_preserved(grades, "kept")


def test_predicts_non_toxic_and_grade_zero_without_labels(frame, texts):
    toxicity_model = fit_toxicity_model(texts(), frame(LABELS_SCHEMA))
    grade_model = fit_grade_model(texts(), frame(LABELS_SCHEMA))
    assert score_toxicity(texts("any"), toxicity_model).first().predicted == 0
    assert score_grades(texts("any"), grade_model, min_grade=1).first()[2:] == (
        0,
        0,
        False,
    )
    assert (
        score_toxicity(texts(), toxicity_model).isEmpty()
        and score_grades(texts(), grade_model, min_grade=1).isEmpty()
    )
