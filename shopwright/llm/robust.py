"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrame operations.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999), with a single deterministic start at the
coordinate-wise median and ridge regularization of the covariance, as in Boudt et al. (2020).
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.operators.joins import lookup_join
from shopwright.session import materialize

# Rank distances with a log-scale histogram to avoid sorting each group.
_SHELLS_PER_DOUBLING = 16
_REWEIGHTING_COVERAGE = 0.975


def fit_mcd(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate the robust `centre`, flattened `precision` matrix and `log_det` of `vector` for each `group`.

    Each C-step refits on the `support_fraction` of a group's points closest to the previous estimate, until the
    group's log-determinant decreases by no more than `tolerance`. Groups therefore converge independently. A final
    reweighting step refits on all inliers. `min_stddevs` holds one standard deviation per coordinate, whose square is
    added to the covariance diagonal. This keeps the matrix invertible when a coordinate is constant and bounds the
    determinant from below, which guarantees termination. Each step is one aggregation over the unconverged groups.
    """
    n_dims = len(min_stddevs)
    moments = _moments(n_dims)
    distance = squared_mahalanobis_distance(n_dims)
    moment_sums = [F.sum(term).alias(name) for name, term in moments.items()]
    distance_bin = F.floor(F.log2(1 + distance) * _SHELLS_PER_DOUBLING).alias("shell")
    group_window = Window.partitionBy("group")
    remaining_support = (
        support_fraction * F.sum("n").over(group_window)
        - F.sum("n").over(group_window.orderBy("shell"))
        + F.col("n")
    )
    weighted_sums = [
        F.sum(F.col(name) * F.col("share")).alias(name) for name in moments
    ]
    estimate_cols = _estimate_from_moments(min_stddevs, support_fraction)
    is_improving = (F.col("log_det") < F.col("before") - tolerance).alias("moving")

    points = materialize(points.select("group", "vector"))
    model = materialize(
        _compute_initial_estimate(points, min_stddevs).withColumn("moving", F.lit(True))
    )
    while not (unconverged := model.where("moving")).isEmpty():
        joined = lookup_join(
            points, unconverged.withColumnRenamed("log_det", "before"), "group", "inner"
        )
        histogram = joined.groupBy("group", "before", distance_bin).agg(*moment_sums)
        support_bins = histogram.withColumn(
            "share", F.least(remaining_support / F.col("n"), F.lit(1.0))
        ).where("share > 0")
        updated = (
            support_bins.groupBy("group", "before")
            .agg(*weighted_sums)
            .select("group", "before", *estimate_cols)
        )
        model = materialize(
            updated.select("*", is_improving)
            .drop("before")
            .unionByName(model.where("NOT moving"))
        )
    inliers = lookup_join(points, model, "group", "inner").where(
        distance <= chi_square_quantile(_REWEIGHTING_COVERAGE, n_dims)
    )
    reweighted_cols = _estimate_from_moments(min_stddevs, _REWEIGHTING_COVERAGE)
    return materialize(
        inliers.groupBy("group").agg(*moment_sums).select("group", *reweighted_cols)
    )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance from `vector` to `centre`, given the `precision` matrix."""
    deltas = [f"(vector[{i}] - centre[{i}])" for i in range(n_dims)]
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dims + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in _upper_triangle_indices(n_dims)
    )
    return F.expr(" + ".join(terms))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at `value` using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + k for k in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))


def _moments(n_dims: int) -> dict[str, Column]:
    first_moments = {f"x_{i}": F.expr(f"vector[{i}]") for i in range(n_dims)}
    second_moments = {
        f"x_{i}_{j}": F.expr(f"vector[{i}] * vector[{j}]")
        for i, j in _upper_triangle_indices(n_dims)
    }
    return {"n": F.lit(1.0), **first_moments, **second_moments}


def _compute_initial_estimate(
    points: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Initialize the centre from the medians and a diagonal covariance from the interquartile ranges."""
    dims = range(len(min_stddevs))
    quartiles = [
        F.percentile_approx(F.col("vector")[i], [0.25, 0.5, 0.75], 1000).alias(f"q_{i}")
        for i in dims
    ]
    inverse_variances = [
        f"1 / (pow((q_{i}[2] - q_{i}[0]) / 1.349, 2) + {min_stddevs[i] ** 2}D)"
        for i in dims
    ]
    return (
        points.groupBy("group")
        .agg(*quartiles)
        .selectExpr(
            "group",
            f"array({', '.join(f'q_{i}[1]' for i in dims)}) AS centre",
            f"array({', '.join(inverse_variances[i] if i == j else '0D' for i in dims for j in dims)}) AS precision",
            "double('inf') AS log_det",
        )
    )


def _estimate_from_moments(
    min_stddevs: Sequence[float], coverage: float
) -> list[Column]:
    """Build the model columns from the summed moments of the central `coverage` fraction of a normal sample."""
    n_dims = len(min_stddevs)
    consistency_factor = coverage / chi_square_cdf(
        chi_square_quantile(coverage, n_dims), n_dims + 2
    )

    def covariance(i: int, j: int) -> Column:
        ridge = min_stddevs[i] ** 2 if i == j else 0.0
        return F.expr(
            f"{consistency_factor}D * (x_{min(i, j)}_{max(i, j)} - x_{i} * x_{j} / n) / n + {ridge}D"
        )

    cov_matrix = F.array(
        *(covariance(i, j) for i in range(n_dims) for j in range(n_dims))
    )
    centre = F.array(*(F.col(f"x_{i}") / F.col("n") for i in range(n_dims)))
    return [
        centre.alias("centre"),
        F.inline(F.array(_invert_matrix(cov_matrix, n_dims))),
    ]


def _invert_matrix(matrix: Column, n_dims: int) -> Column:
    """Compute the inverse (`precision`) and `log_det` of a flattened positive-definite matrix using Gauss-Jordan."""

    def eliminate(state: Column, k: Column) -> Column:
        entries = state["precision"]
        pivot = entries[k * n_dims + k]

        def update_entry(entry: Column, index: Column) -> Column:
            i, j = F.floor(index / n_dims), index % n_dims
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, entry / pivot)
                .when(j == k, -entry / pivot)
                .otherwise(
                    entry - entries[i * n_dims + k] * entries[k * n_dims + j] / pivot
                )
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(entries, update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = F.struct(matrix.alias("precision"), F.lit(0.0).alias("log_det"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(n_dims - 1)), initial_state, eliminate
    )
