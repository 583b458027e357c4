"""K-means clustering of films into segments based on their features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    desc,
    lit,
    sort_array,
)

from reelmart.functions.randomness import DEFAULT_SEED
from reelmart.operators.joins import lookup_join
from reelmart.operators.keys import count_by_key
from reelmart.operators.windows import with_row_number
from reelmart.runtime.scratch import materialize, materialize_measured

N_SEGMENTS = 18
MAX_ITERATIONS = 30


def segment_films(
    features: DataFrame, k: int = N_SEGMENTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster films and return each film's `id`, `n_features` and `segment` (0 to `k - 1`).

    Each feature is one dimension. Films with identical features collapse into one weighted sparse vector, so k-means
    iterates over distinct feature combinations rather than films. `features` is read more than once.
    """
    ranked = with_row_number(
        count_by_key(features, ["kind", "value"]),
        [desc("n_rows"), "kind", "value"],
        "rank",
    )
    dimension = (col("rank") - 1).alias("dimension")
    indexed = lookup_join(
        features, ranked.select("kind", "value", dimension), ["kind", "value"]
    )
    film_dimensions = indexed.groupBy("id").agg(
        count("*").cast("int").alias("n_features"),
        sort_array(collect_set("dimension")).alias("dimensions"),
    )
    films, metrics = materialize_measured(
        film_dimensions, "vectors", last=F.max(array_max("dimensions"))
    )
    if not metrics["n_rows"]:
        return films.select("id", "n_features", lit(0).alias("segment"))

    vocabulary = [str(index) for index in range(metrics["last"] + 1)]
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="features"
    )
    terms = col("dimensions").cast("array<string>")
    combinations = count_by_key(films, ["dimensions"], "weight").withColumn(
        "terms", terms
    )
    points = materialize(
        encoder.transform(combinations).sortWithinPartitions("dimensions"), "points"
    )
    model = KMeans(
        k=k,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        weightCol="weight",
        predictionCol="segment",
    ).fit(points)
    segments = model.transform(points).select("dimensions", "segment")
    return lookup_join(films, segments, ["dimensions"]).select(
        "id", "n_features", "segment"
    )


def segment_means(segments: DataFrame, features: DataFrame) -> DataFrame:
    """Return each segment's `n_films` and centroid: one row per feature present, with the `share` of films having it."""
    counts = count_by_key(
        lookup_join(features, segments.select("id", "segment"), ["id"]),
        ["segment", "kind", "value"],
    )
    with_sizes = lookup_join(
        counts, count_by_key(segments, ["segment"], "n_films"), ["segment"]
    )
    return with_sizes.select(
        "segment",
        "n_films",
        "kind",
        "value",
        (col("n_rows") / col("n_films")).alias("share"),
    )
