"""Predict the ratings and runtimes that are missing from the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, floor, isnull, log1p, log2, when

from reelmart.functions.values import rating_or_null
from reelmart.learning.regression import FeatureRegression
from reelmart.learning.traits import to_distinct_features, hash_label_set
from reelmart.models.catalogue import Catalogue
from reelmart.models.staging import directors, select_valid_labels
from reelmart.operators.rows import drop_nulls
from reelmart.sinks.warehouse import Warehouse

RATING_MODEL = FeatureRegression(
    name="film_rating",
    kinds=("genre", "theme", "studio", "director", "crew"),
    numeric=("era", "era_squared", "log_length", "lacks_length"),
    bounds=(0.5, 5.0),
)

# Runtimes outside the bounds are serials or typos, and are excluded from training.
RUNTIME_MODEL = FeatureRegression(
    name="film_runtime",
    kinds=("genre", "genre_mix", "outlet", "outlet_mix", "cast_size"),
    numeric=("era",),
    bounds=(1, 300),
)


def _scaled_release_year() -> Column:
    """Return the release year as centuries since 2000."""
    return (col("date") - 2000.0) / 100


def predict_ratings(catalogue: Catalogue, warehouse: Warehouse) -> DataFrame:
    """Return `id`, actual `rating` and `predicted_rating` for unrated and held-out films."""
    films = drop_nulls(catalogue.films("date", "minute", "rating"), ["id"]).select(
        "id",
        rating_or_null().alias("rating"),
        rating_or_null().cast("double").alias("target"),
        _scaled_release_year().alias("era"),
        (_scaled_release_year() ** 2).alias("era_squared"),
        log1p("minute").alias("log_length"),
        isnull("minute").cast("double").alias("lacks_length"),
    )
    features = to_distinct_features(
        genre=select_valid_labels(catalogue["genres"], "genre"),
        theme=select_valid_labels(catalogue["themes"], "theme"),
        studio=select_valid_labels(catalogue["studios"], "studio"),
        director=select_valid_labels(directors(catalogue["crew"]), "name"),
        crew=select_valid_labels(catalogue["crew"], "name"),
    )
    predictions = RATING_MODEL.fill_gaps(
        warehouse, films, features, is_gap=isnull("rating")
    )
    return predictions.select(
        "id", "rating", col("prediction").alias("predicted_rating")
    )


def impute_runtimes(catalogue: Catalogue, warehouse: Warehouse) -> DataFrame:
    """Return `id`, actual `minute` and `predicted_minute` for held-out films and films with no runtime."""
    valid_runtime = when(
        col("minute").between(*RUNTIME_MODEL.bounds), col("minute").cast("double")
    )
    films = drop_nulls(catalogue.films("date", "minute"), ["id"]).select(
        "id",
        "minute",
        valid_runtime.alias("target"),
        _scaled_release_year().alias("era"),
    )
    genres = select_valid_labels(catalogue["genres"], "genre")
    release_types = select_valid_labels(catalogue["releases"], "type")
    cast_size_bin = floor(2 * log2(count_distinct("name") + 1))
    features = to_distinct_features(
        genre=genres,
        genre_mix=hash_label_set(genres),
        outlet=release_types,
        outlet_mix=hash_label_set(release_types),
        cast_size=select_valid_labels(catalogue["actors"], "name")
        .groupBy("id")
        .agg(cast_size_bin),
    )
    predictions = RUNTIME_MODEL.fill_gaps(
        warehouse, films, features, is_gap=isnull("minute")
    )
    return predictions.select(
        "id", "minute", col("prediction").alias("predicted_minute")
    )
