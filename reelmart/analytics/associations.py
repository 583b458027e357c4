"""Co-occurrence analysis for films: country co-productions and theme association rules."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    explode,
    size,
    sort_array,
)

from reelmart.operators.joins import lookup_join
from reelmart.operators.keys import count_by_key
from reelmart.operators.pairs import find_cooccurring_pairs
from reelmart.operators.rows import create_literal_df
from reelmart.runtime.scratch import materialize, materialize_measured

_ITEMSET_SCHEMA = "items array<string>, n_films bigint"


def country_coproductions(film_countries: DataFrame) -> DataFrame:
    """Compute the shared film count and Jaccard similarity (`overlap`) for each pair of countries.

    `film_countries` must contain distinct (id, country) rows.
    """
    countries_df = materialize(film_countries, "countries")
    pairs = find_cooccurring_pairs(countries_df, None, "id", "country", 1).toDF(
        "country_a", "country_b", "n_films"
    )
    country_counts = count_by_key(countries_df, ["country"])
    union_size = col("n_a") + col("n_b") - col("n_films")
    return (
        pairs.join(country_counts.toDF("country_a", "n_a"), "country_a")
        .join(country_counts.toDF("country_b", "n_b"), "country_b")
        .select(
            "country_a",
            "country_b",
            "n_films",
            (col("n_films") / union_size).alias("overlap"),
        )
    )


def theme_association_rules(
    film_themes: DataFrame,
    min_films: int = 3,
    inverse_min_support: int = 500,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine single-consequent theme association rules, with their `n_films`, `confidence` and `lift`.

    `film_themes` must contain distinct (id, theme) rows. A rule must cover at least `min_films` films and have a
    support of at least `1 / inverse_min_support`.
    """
    themes_df = materialize(film_themes, "themes")
    n_baskets = themes_df.select("id").distinct().count()
    itemsets = _frequent_itemsets(
        themes_df, max(min_films, math.ceil(n_baskets / inverse_min_support))
    )

    rules = (
        itemsets.filter(size("items") > 1)
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
        .join(itemsets.toDF("antecedent", "n_antecedent"), "antecedent")
    )
    item_counts = itemsets.filter(size("items") == 1).select(col("items")[0], "n_films")
    rules_with_counts = lookup_join(
        rules, item_counts.toDF("consequent", "n_consequent"), ["consequent"]
    )
    confidence = col("n_films") / col("n_antecedent")
    lift = confidence * n_baskets / col("n_consequent")
    return rules_with_counts.filter(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        "n_films",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _frequent_itemsets(film_themes: DataFrame, min_count: int) -> DataFrame:
    """Return the theme itemsets that occur in at least `min_count` films, each as a sorted array.

    Infrequent themes are filtered out first, so basket size is bounded by the number of frequent themes, which does
    not grow with the number of films.
    """
    frequent_themes = count_by_key(film_themes, ["theme"]).filter(
        col("n_rows") >= min_count
    )
    pruned = lookup_join(film_themes, frequent_themes, ["theme"], "left_semi")
    baskets, metrics = materialize_measured(
        pruned.groupBy("id").agg(collect_list("theme").alias("items")), "baskets"
    )
    if not metrics["n_rows"]:
        return create_literal_df(film_themes.sparkSession, [], _ITEMSET_SCHEMA)
    # FP-growth converts `minSupport` back to a count. Subtract 0.5 so rounding cannot push it above `min_count`.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / metrics["n_rows"],
        numPartitions=film_themes.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return materialize(
        itemsets.select(
            sort_array("items").alias("items"), col("freq").alias("n_films")
        ),
        "itemsets",
    )
