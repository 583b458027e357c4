"""Regression on high-cardinality categorical film features, such as the director.

Each categorical feature is target encoded as an effect: its films' mean deviation from the global mean, shrunk towards
zero for rare features. A linear model then combines the film's mean effect per feature kind with its numeric features.
The effects are stored as a table and joined, so the number of features is unlimited, both overall and per film.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from reelmart.learning.holdout import is_held_out, report_holdout_metrics
from reelmart.operators.joins import lookup_join
from reelmart.runtime.scratch import (
    materialize,
    materialize_if_large,
    materialize_measured,
)
from reelmart.sinks.warehouse import MODELS, Warehouse

# Smoothing strength: each effect is computed as if the feature had this many extra films at the global mean.
PRIOR_FILMS = 3
FOLDS = 10
RIDGE = 1e-3


@dataclass(frozen=True)
class FeatureRegression:
    """A ridge regression on target-encoded features, stored as `models.<name>`.

    Films have an `id` and the `numeric` columns, where nulls are treated as zero. Categorical features are distinct
    (id, kind, value) rows of the given `kinds`. Predictions are clipped to `bounds`.
    """

    name: str
    kinds: Sequence[str]
    numeric: Sequence[str]
    bounds: tuple[float, float]

    def train(
        self, warehouse: Warehouse, films: DataFrame, features: DataFrame
    ) -> None:
        """Fit the model to the films' `target`, and publish the effects and weights in one step."""
        with_folds = films.withColumn("fold", pmod(xxhash64("id"), lit(FOLDS)))
        films, metrics = materialize_measured(
            with_folds, "training", mean=avg("target")
        )
        mean = metrics["mean"] if metrics["n_rows"] else sum(self.bounds) / 2

        observations = materialize_if_large(
            lookup_join(features, films.select("id", "fold", "target"), ["id"])
        )
        by_fold = observations.groupBy("kind", "value", "fold")
        fold_sums = materialize(
            by_fold.agg(
                F.sum(col("target") - mean).alias("excess"), count("*").alias("n")
            ),
            "sums",
        )
        effects = fold_sums.groupBy("kind", "value").agg(
            _smoothed_effect(F.sum("excess"), F.sum("n"))
        )

        # Fit the weights on out-of-fold effects to avoid target leakage, which would overfit rare features.
        feature_window = Window.partitionBy("kind", "value")
        out_of_fold_effect = _smoothed_effect(
            *[F.sum(name).over(feature_window) - col(name) for name in ("excess", "n")]
        )
        encoded = lookup_join(
            observations,
            fold_sums.select("kind", "value", "fold", out_of_fold_effect),
            ["kind", "value", "fold"],
        )
        intercept, weights = (
            self._fit(self._features(films, encoded))
            if metrics["n_rows"]
            else (mean, {})
        )
        warehouse.publish(
            warehouse.stage(effects, self.name, MODELS),
            mean=mean,
            intercept=intercept,
            weights=weights,
        )

    def predict(
        self, warehouse: Warehouse, films: DataFrame, features: DataFrame
    ) -> DataFrame:
        """Add a `prediction` column using the stored model. Features not seen in training get a zero effect."""
        effects = warehouse.attach(self.name, MODELS)
        model = warehouse.notes(self.name, MODELS)
        film_features = materialize_if_large(
            lookup_join(features, films.select("id"), ["id"], "left_semi"), "traits"
        )
        encoded = lookup_join(film_features, effects, ["kind", "value"], "left").fillna(
            {"effect": 0.0}
        )
        feature_matrix = self._features(films, encoded)
        estimate = sum(
            (col(name) * weight for name, weight in model["weights"].items()),
            lit(model["intercept"]),
        )
        low, high = (lit(float(bound)) for bound in self.bounds)
        return feature_matrix.select(
            *films.columns, least(greatest(estimate, low), high).alias("prediction")
        )

    def fill_gaps(
        self,
        warehouse: Warehouse,
        films: DataFrame,
        features: DataFrame,
        is_gap: Column,
    ) -> DataFrame:
        """Train without the holdout set, score it and the films matching `is_gap`, and report the holdout RMSE."""
        films = materialize(films, "films")
        features = materialize(features, "traits")
        target = col("target")
        self.train(
            warehouse, films.filter(~is_held_out() & target.isNotNull()), features
        )
        predictions = materialize(
            self.predict(warehouse, films.filter(is_held_out() | is_gap), features),
            "predictions",
        )

        def rmse(estimate: Column | float) -> Column:
            return sqrt(avg((target - estimate) ** 2))

        metrics = predictions.filter(is_held_out()).agg(
            count(target).alias("n_films"),
            rmse(col("prediction")).alias("rmse"),
            rmse(warehouse.notes(self.name, MODELS)["mean"]).alias("rmse_of_mean"),
        )
        report_holdout_metrics(warehouse, self.name, metrics)
        return predictions

    def _features(self, films: DataFrame, effects: DataFrame) -> DataFrame:
        mean_effects = [
            avg(when(col("kind") == kind, col("effect"))).alias(kind)
            for kind in self.kinds
        ]
        return films.join(
            effects.groupBy("id").agg(*mean_effects), "id", "left"
        ).fillna(0.0, [*self.kinds, *self.numeric])

    def _fit(self, feature_matrix: DataFrame) -> tuple[float, dict[str, float]]:
        feature_names = [*self.kinds, *self.numeric]
        training_data = materialize(
            feature_matrix.select(
                "target", array(*feature_names).cast("array<double>").alias("x")
            ),
            "features",
        )
        estimator = LinearRegression(labelCol="target", solver="normal", regParam=RIDGE)
        model = estimator.fit(
            training_data.select("target", array_to_vector("x").alias("features"))
        )
        return model.intercept, dict(
            zip(feature_names, model.coefficients.toArray().tolist())
        )


def _smoothed_effect(residual_sum: Column, n_films: Column) -> Column:
    return (residual_sum / (n_films + PRIOR_FILMS)).alias("effect")
