"""Test robust estimators and the quality filters built on them. The low-quality texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwright.llm import quality_rules, queries
from shopwright.llm.quality_rules import evaluate_quality, compute_text_statistics
from shopwright.llm.robust import chi_square_quantile, fit_mcd
from tests.llm.support import assert_extra_columns_preserved, generate_text, words
from tests.support.inspect import multiset, collect_rows


def test_chi_square_quantiles_match_tabulated_values():
    quantiles = [chi_square_quantile(0.975, dof) for dof in (1, 2, 5)]
    assert quantiles == pytest.approx([5.024, 7.378, 12.833], abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers_per_group(frame):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 2]])
    centres = {"a": np.zeros(3), "b": np.array([10.0, -5, 2])}
    points = [
        (group, vector.tolist())
        for group, centre in centres.items()
        for shift, count in ((0, 4000), (np.array([4, -4, 0]), 1000))
        for vector in rng.multivariate_normal(centre + shift, covariance, count)
    ]
    models = fit_mcd(
        frame("group STRING, vector ARRAY<DOUBLE>", *points), [0.001] * 3
    ).collect()
    assert len(models) == 2
    for model in models:
        estimated_covariance = np.linalg.inv(np.reshape(model.precision, (3, 3)))
        np.testing.assert_allclose(model.centre, centres[model.group], atol=0.08)
        np.testing.assert_allclose(
            estimated_covariance, covariance, rtol=0.1, atol=0.06
        )
        assert model.log_det == pytest.approx(
            np.linalg.slogdet(estimated_covariance)[1]
        )


def test_mcd_estimate_is_unaffected_by_slower_converging_group(frame):
    rng = np.random.default_rng(2)
    samples = {
        "calm": rng.normal(size=(300, 2)),
        "wild": rng.lognormal(sigma=3, size=(300, 2)),
    }
    rows = [
        (group, vector)
        for group, vectors in samples.items()
        for vector in vectors.tolist()
    ]
    points = frame("group STRING, vector ARRAY<DOUBLE>", *rows)
    isolated_fit = fit_mcd(points.where("group = 'calm'"), [0.01] * 2).first()
    joint_fit = fit_mcd(points, [0.01] * 2).where("group = 'calm'").first()
    np.testing.assert_allclose(
        joint_fit.centre + joint_fit.precision,
        isolated_fit.centre + isolated_fit.precision,
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_repeated_word_count_is_exact_despite_hash_collisions(
    texts, monkeypatch, colliding
):
    def count_repeated_words(text):
        trigrams = [
            tuple(words(text)[start : start + 3])
            for start in range(len(words(text)) - 2)
        ]
        counts = Counter(trigrams)
        return len(
            {
                start + i
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for i in range(3)
            }
        )

    if colliding:
        monkeypatch.setattr(quality_rules, "window_hash", lambda *_: F.lit(-1))
    rng = random.Random(1)
    inputs = [
        " ".join(rng.choices(["a", "A", "ab", "b", "é"], k=length))
        for length in range(60)
    ]
    stats = texts(*inputs).select(
        "doc_id", F.inline(F.array(compute_text_statistics(F.col("text"))))
    )
    assert collect_rows(stats, "doc_id", "n_repeat_words") == multiset(
        *enumerate(map(count_repeated_words, inputs))
    )


def test_quality_is_evaluated_per_source_and_small_sources_fall_back_to_language(frame):
    def generate_table_text(seed):
        return generate_text(seed, 80).replace(" ", " | ")

    rows = [
        *((generate_text(seed, 100 + seed), "aa", "novels") for seed in range(300)),
        *((generate_table_text(seed), "aa", "tables") for seed in range(60)),
        *(
            (generate_table_text(360), "aa", "novels"),
            (generate_table_text(361), "aa", None),
            (generate_text(362, 200), "aa", None),
        ),
    ]
    docs = frame(
        "doc_id BIGINT, text STRING, lang STRING, source STRING",
        *((n, *row) for n, row in enumerate(rows))
    )
    assert collect_rows(
        evaluate_quality(docs).where("NOT kept"), "doc_id", "base_failed"
    ) == multiset((360, False), (361, False))


def test_rejects_low_quality_documents_and_keeps_readable_ones(
    spark, sample, sample_labels
):
    evaluated = (
        queries.quality_verdicts(spark, sample).join(sample_labels, "doc_id").toPandas()
    )
    assert evaluated.kept[evaluated.quality == 0].mean() <= 0.02
    assert (
        evaluated.kept[(evaluated.quality == 1) & ~evaluated.base_failed].mean() >= 0.98
    )


def test_evaluates_edge_case_rows_with_identical_peers(odd_docs):
    evaluated = evaluate_quality(odd_docs, min_peers=1)
    expected = [
        (doc_id, doc_id not in (1, 2, 3, 7)) for doc_id in (1, 2, 3, 4, 5, 5, 7, None)
    ]
    assert collect_rows(evaluated, "doc_id", "kept") == multiset(*expected)
    assert evaluated.where("base_failed <> isnull(distance)").isEmpty()
    assert_extra_columns_preserved(evaluated.toPandas(), "kept")


def test_empty_input_returns_no_rows(odd_docs):
    assert evaluate_quality(odd_docs.limit(0)).isEmpty()
