"""Multinomial naive Bayes classifier that predicts a film's theme group from its description and genres."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    try_divide,
)

from reelmart.learning.holdout import is_held_out, report_holdout_metrics
from reelmart.models.staging import select_valid_labels
from reelmart.operators.joins import lookup_join
from reelmart.operators.rows import drop_nulls, create_literal_df
from reelmart.runtime.scratch import materialize
from reelmart.sinks.warehouse import MODELS, Warehouse

MODEL_NAME = "theme_group"
# Words and genres are hashed into this many features, which bounds the model size regardless of vocabulary size.
N_FEATURES = 1 << 15
SMOOTHING = 0.1


def featurize(
    films: DataFrame, genres: DataFrame, n_features: int = N_FEATURES
) -> DataFrame:
    """Return each film's `id` and a binary `features` vector hashed from its genres and all description words."""
    bucket = concat(lit("genre "), pmod(F.hash("genre"), lit(n_features)))
    genre_terms = (
        select_valid_labels(genres, "genre")
        .groupBy("id")
        .agg(collect_set(bucket).alias("genres"))
    )
    words = regexp_extract_all(lower("description"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    terms = concat(coalesce(words, array()), coalesce("genres", array()))
    film_terms = films.join(genre_terms, "id", "left").select(
        "id", terms.alias("terms")
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    return hasher.transform(film_terms).drop("terms")


def train(
    warehouse: Warehouse,
    features: DataFrame,
    labels: DataFrame,
    theme_groups: DataFrame,
) -> None:
    """Train on (id, theme_group) `labels` and publish the classifier and its classes as `models.theme_group`.

    Without training examples, the model always predicts the first group in the `theme_groups` lookup table. That table
    also bounds the number of classes.
    """
    examples = labels.join(features, "id")
    groups = sorted(
        row.theme_group for row in examples.select("theme_group").distinct().collect()
    )
    groups = groups or [theme_groups.agg(F.min("theme_group")).first()[0]]
    classes = create_literal_df(
        warehouse.spark, enumerate(groups), "label int, theme_group string"
    )
    staged = warehouse.stage(classes.coalesce(1), MODEL_NAME, MODELS)
    # Save the classifier in the staged table's directory, where scans ignore it, so both are replaced in one step.
    path = f"{staged.path}/_classifier" if len(groups) > 1 else None
    if path:
        NaiveBayes(smoothing=SMOOTHING).fit(
            examples.join(broadcast(classes), "theme_group")
        ).save(path)
    warehouse.publish(staged, groups=groups, classifier=path)


def predict(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Apply the published model, replacing the `features` column with `predicted_group`."""
    metadata = warehouse.notes(MODEL_NAME, MODELS)
    if metadata["classifier"]:
        scored = NaiveBayesModel.load(metadata["classifier"]).transform(features)
    else:
        scored = features.withColumn("prediction", lit(0))
    group = get(lit(metadata["groups"]), col("prediction").cast("int")).cast("string")
    return scored.select(
        *features.drop("features").columns, group.alias("predicted_group")
    )


def suggest_theme_groups(
    warehouse: Warehouse,
    films: DataFrame,
    genres: DataFrame,
    themes: DataFrame,
    theme_groups: DataFrame,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Return `id`, `has_label` and `predicted_group` for unlabelled and holdout films, and report the hit rate."""
    features = materialize(
        featurize(drop_nulls(films, ["id"]), genres, n_features), "features"
    )
    labels = materialize(
        lookup_join(themes, theme_groups, ["theme"])
        .select("id", "theme_group")
        .distinct(),
        "labels",
    )
    train(warehouse, features, labels.filter(~is_held_out()), theme_groups)

    labelled = labels.select("id", lit(True).alias("has_label")).distinct()
    flagged = features.join(labelled, "id", "left").fillna({"has_label": False})
    predictions = materialize(
        predict(warehouse, flagged.filter(is_held_out() | ~col("has_label"))),
        "predictions",
    )

    ground_truth = labels.select(
        "id", col("theme_group").alias("predicted_group"), lit(1).alias("hit")
    )
    evaluated = predictions.filter("has_label").join(
        ground_truth, ["id", "predicted_group"], "left"
    )
    hit_rate = try_divide(count("hit"), count("*"))
    report_holdout_metrics(
        warehouse,
        MODEL_NAME,
        evaluated.agg(count("*").alias("n_films"), hit_rate.alias("hit_rate")),
    )
    return predictions
