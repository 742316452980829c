"""Test source mixing against a reference implementation that sorts each source by hash."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwright.llm.mixing import assign_cyclic_weights, sample_mixture, mix_sources
from tests.llm.support import assert_extra_columns_preserved
from tests.support.inspect import multiset, collect_rows

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def test_thresholds_match_sorted_reference_and_smaller_mixtures_are_subsets(
    spark, frame
):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(1 + id % 9)) AS text",
        "if(id % 50 = 0, 'rare', if(id % 2 = 0, 'a', 'b')) AS source",
    )
    budgets = (0.01, 0.4, 1.0)
    mixed = mix_sources(
        docs, frame(WEIGHTS_SCHEMA, ("a", 3.0), ("b", 1.0), ("rare", 4.0)), budgets
    )
    result = mixed.withColumn(
        "hash", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 4)
    ).toPandas()
    for _, source_docs in result.sort_values("hash").groupby("source"):
        for budget_index, target in enumerate(source_docs.targets.iloc[0]):
            epochs, remainder = divmod(target, source_docs["size"].sum())
            has_extra_copy = (
                source_docs["size"].cumsum() - source_docs["size"] / 2 < remainder
            )
            assert list(source_docs.copies.str[budget_index]) == list(
                epochs + has_extra_copy
            )
    sources = result.groupby("source").first()
    assert np.sum(list(sources.targets), axis=0) == pytest.approx(
        np.multiply(budgets, result["size"].sum())
    )
    assert sources.targets["rare"][2] == 3 * sources.source_size["rare"]
    assert sources.targets["a"][2] == pytest.approx(3 * sources.targets["b"][2])
    assert all(list(copies) == sorted(copies) for copies in result.copies)


def test_oversized_budget_caps_weighted_sources_at_three_epochs(frame):
    docs = frame(
        "doc_id BIGINT, text STRING, source STRING",
        (1, "a b", None),
        (2, "c d e f g", "unweighted"),
    )
    assert collect_rows(
        sample_mixture(docs, frame(WEIGHTS_SCHEMA, (None, 1.0))), "doc_id"
    ) == multiset((1,), (1,), (1,))


def test_mixing_and_sampling_preserve_edge_case_rows(odd_docs):
    weights = assign_cyclic_weights(odd_docs, (5, 2))
    assert collect_rows(weights) == multiset(("books", 5), ("web", 2), (None, 5))
    mixed = mix_sources(odd_docs, weights).toPandas()
    assert list(mixed.copies.str[0]) == [
        1 if doc_id == 4 else 3 for doc_id in mixed.doc_id
    ]
    assert_extra_columns_preserved(mixed, "size")
    sampled = sample_mixture(odd_docs, weights).toPandas()
    assert (
        list(sampled.columns) == odd_docs.columns
        and len(sampled) == mixed.copies.str[0].sum()
    )
    assert_extra_columns_preserved(sampled)


def test_empty_or_blank_input_returns_empty_mixture(odd_docs):
    for docs in (odd_docs.limit(0), odd_docs.where("doc_id <= 3")):
        assert sample_mixture(docs, assign_cyclic_weights(docs, (1,))).isEmpty()
