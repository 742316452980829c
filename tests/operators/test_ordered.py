"""Test that running aggregates over sliced groups match window functions, including across slice boundaries."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopwright.operators.ordered import (
    exact_quantiles,
    last_before,
    number_rows,
    sum_before,
)
from shopwright.session import create_local_dataframe
from tests.support.inspect import multiset, collect_rows


@pytest.fixture(scope="module")
def series(crowded):
    """Return groups that span many slices, including a null-key group, with long runs of null values."""
    rng = random.Random(5)
    data = [
        (
            rng.choice(["hot", "hot", "hot", None, f"k{step % 9}"]),
            step,
            rng.choice([None] * 30 + [step % 7]),
        )
        for step in range(600)
    ]
    return create_local_dataframe(
        crowded, data, "key STRING, step BIGINT, value BIGINT"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(series, keys):
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert collect_rows(
        sum_before(series, keys, ["step"], "value", "result")
    ) == collect_rows(
        series.withColumn("result", F.zeroifnull(F.sum("value").over(preceding_window)))
    )
    assert collect_rows(
        last_before(series, keys, ["step"], "value", "result")
    ) == collect_rows(
        series.withColumn(
            "result", F.last("value", ignorenulls=True).over(preceding_window)
        )
    )


def test_identical_rows_get_unique_row_numbers_across_partitions(crowded):
    duplicates = crowded.range(0, 4000, 1, 16).select((F.col("id") * 0).alias("key"))
    numbered = number_rows(duplicates, ["key"], ["key"], "number").withColumn(
        "task", F.spark_partition_id()
    )
    result = numbered.toPandas()
    assert sorted(result.number) == list(range(1, 4001))
    assert result.task.value_counts().max() <= 2000


def test_exact_quantiles_match_nearest_rank_values(series):
    quantiles = {"low": Fraction(1, 5), "median": Fraction(1, 2), "top": Fraction(1)}
    groups = {}
    for key, step in series.select("key", F.col("step") % 50).collect():
        groups.setdefault(key, []).append(step)
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    series_with_ties = series.withColumn("step", F.col("step") % 50)
    assert collect_rows(
        exact_quantiles(series_with_ties, ["key"], "step", quantiles)
    ) == multiset(*expected)
