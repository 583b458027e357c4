"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in pure Spark SQL.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999) with two deterministic initial estimates, regularised by adding
the identity matrix to every covariance (Boudt et al., 2020). Points must therefore be scaled to units of the smallest
meaningful spread. A feature that is constant within a group does not make the covariance singular.

An estimate is a row with the `centre`, the `precision` matrix as a flat array, and the `log_det` of the covariance.
"""

import math
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    log1p,
    min_by,
    struct,
)

from reelmart.operators.joins import MaterializedLookup

# Distances are grouped into log-scale bins about 3% wide, so no task has to sort a group's points.
_BINS_PER_LOG_UNIT = 32
_CONVERGED_LOG_DET = 0.02
# The fit usually converges in five steps. This limit only guards against oscillation between two bins.
_MAX_STEPS = 30


def fit_mcd(points: DataFrame, n_dimensions: int, support: float) -> DataFrame:
    """Return the reweighted MCD estimate for each `group` of the materialized `points`, with features in array `x`.

    Each concentration step (C-step) refits an estimate on the nearest `support` fraction of its group, which lowers the
    determinant. Once all groups have converged, the initialisation that reached the lower determinant is selected.
    """
    mcd = _McdSteps(n_dimensions)
    estimates = MaterializedLookup(mcd.starts(points))
    for _ in range(_MAX_STEPS):
        updated = mcd.concentrate(estimates.attach_to(points, ["group"]), support)
        estimates = MaterializedLookup(
            updated, gain=F.max(col("before") - col("log_det"))
        )
        if (estimates.measured["gain"] or 0) < _CONVERGED_LOG_DET:
            break

    best_estimate = min_by(struct("centre", "covariance"), struct("log_det", "start"))
    raw = (
        estimates.rows.groupBy("group")
        .agg(best_estimate.alias("winner"))
        .select("group", "winner.*")
    )
    raw = MaterializedLookup(
        mcd.invert(raw, _consistency_factor(support, n_dimensions))
    )
    inliers = raw.attach_to(points, ["group"]).filter(
        mcd.distance <= chi_square_quantile(0.975, n_dimensions)
    )
    reweighted = (
        inliers.groupBy("group")
        .agg(*mcd.moments)
        .select("group", *mcd.centre_and_covariance)
    )
    return mcd.invert(reweighted, _consistency_factor(0.975, n_dimensions)).select(
        "group", "centre", "precision"
    )


def squared_distance(n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of a row's `x` from its `centre`, using its `precision` matrix."""
    terms = [
        f"{1 if i == j else 2} * precision[{i * n_dimensions + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dimensions), 2)
    ]
    return F.abs(expr(" + ".join(terms)))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the quantile using Wilson-Hilferty: the cube root of a chi-square variable is nearly normal."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _consistency_factor(fraction: float, dof: int) -> float:
    """Return the factor that scales the covariance of a normal sample's central `fraction` up to the full sample's."""
    return fraction / _wilson_hilferty_normal(dof + 2).cdf(
        (chi_square_quantile(fraction, dof) / (dof + 2)) ** (1 / 3)
    )


class _McdSteps:
    """FAST-MCD steps for `n`-dimensional points. Column expressions are built once and reused."""

    def __init__(self, n: int):
        self._n = n
        products = {"n": "1d"} | {f"s{i}": f"x[{i}]" for i in range(n)}
        products |= {
            f"s{i}_{j}": f"x[{i}] * x[{j}]"
            for i, j in combinations_with_replacement(range(n), 2)
        }
        covariance_exprs = [
            f"s{min(i, j)}_{max(i, j)} / n - s{i} * s{j} / (n * n)"
            for i in range(n)
            for j in range(n)
        ]
        self.distance = squared_distance(n)
        self.moments = [
            expr(f"sum({product}) AS {name}") for name, product in products.items()
        ]
        self._shared_moments = [
            expr(f"sum(share * {name}) AS {name}") for name in products
        ]
        self.centre_and_covariance = [
            expr(f"array({', '.join(f's{i} / n' for i in range(n))}) AS centre"),
            expr(f"array({', '.join(covariance_exprs)}) AS covariance"),
        ]

    def starts(self, points: DataFrame) -> DataFrame:
        """Return two initial estimates per group: the classical one and a spherical one centred on the median.

        Rounding limits the number of distinct values that the median aggregate has to buffer.
        """
        median = array(
            *[expr(f"median(rint(x[{i}] * 4) / 4)") for i in range(self._n)]
        ).alias("median")
        summary = (
            points.groupBy("group")
            .agg(*self.moments, median)
            .select("*", *self.centre_and_covariance)
        )
        spherical = f"struct(1 AS start, median AS centre, array_repeat(0d, {self._n**2}) AS covariance)"
        classical = "struct(0 AS start, centre, covariance)"
        return self.invert(
            summary.selectExpr("group", f"inline(array({classical}, {spherical}))")
        )

    def concentrate(
        self, points_with_estimates: DataFrame, support: float
    ) -> DataFrame:
        """Run one C-step per group and initialisation. The bin at the support cutoff is weighted proportionally."""
        fit_keys = ["group", "start", "before"]
        distance_bin = floor(log1p(self.distance) * _BINS_PER_LOG_UNIT).alias("shell")
        bins = (
            points_with_estimates.withColumn("before", col("log_det"))
            .groupBy(*fit_keys, distance_bin)
            .agg(*self.moments)
        )
        window = Window.partitionBy(*fit_keys)
        n_remaining = (
            ceil(F.sum("n").over(window) * support)
            - F.sum("n").over(window.orderBy("shell"))
            + col("n")
        )
        support_bins = bins.withColumn(
            "share", least(n_remaining / col("n"), lit(1.0))
        ).filter(col("share") > 0)
        return self.invert(
            support_bins.groupBy(*fit_keys)
            .agg(*self._shared_moments)
            .select(*fit_keys, *self.centre_and_covariance)
        )

    def invert(self, estimates: DataFrame, scale: float = 1.0) -> DataFrame:
        """Add `precision` and `log_det` for `scale * covariance + identity`, using the sweep operator on each pivot."""
        n = self._n
        row = f"(at div {n})"
        column = f"(at % {n})"
        pivot = f"swept.cells[k * {n + 1}]"
        sweep = f"""
            aggregate(
                sequence(0, {n - 1}),
                struct(
                    transform(covariance, (cell, at) -> cell * {scale}d + int({row} = {column})) AS cells,
                    0d AS sum),
                (swept, k) -> struct(
                    transform(swept.cells, (cell, at) -> CASE
                        WHEN {row} = k AND {column} = k THEN -1 / cell
                        WHEN {row} = k OR {column} = k THEN cell / {pivot}
                        ELSE cell - swept.cells[{row} * {n} + k] * swept.cells[k * {n} + {column}] / {pivot}
                    END) AS cells,
                    swept.sum + ln({pivot}) AS sum),
                swept -> struct(transform(swept.cells, cell -> -cell) AS precision, swept.sum AS log_det))"""
        return estimates.selectExpr("*", f"inline(array({sweep}))")
