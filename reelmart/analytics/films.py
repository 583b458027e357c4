"""Reports on films, genres and studios."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    least,
    min_by,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from reelmart.functions.text import is_present
from reelmart.functions.values import decade_of, rating_or_null
from reelmart.models.staging import (
    directors,
    join_distinct_labels,
    stg_movies,
    select_valid_labels,
)
from reelmart.operators.joins import lookup_join
from reelmart.operators.quantiles import exact_quantiles
from reelmart.operators.rows import drop_nulls, union_all, union_with_source_label
from reelmart.operators.windows import top_k_per_key

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
QUANTILE_ACCURACY = 1000
RUNTIME_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def film_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize all nine tables into one row per cleaned film.

    Child tables are unioned and aggregated together to avoid join fan-out. Ids that match no cleaned film, such as
    the fallback id, are dropped before lists are collected. The largest tables contribute only counts and a date, so
    they use a separate hash aggregate: one that collects lists quickly falls back to sort-based aggregation.
    """
    films = stg_movies(tables["movies"].select("id", "name", "date"))
    list_dfs = {
        "genres": select_valid_labels(tables["genres"], "genre"),
        "countries": select_valid_labels(tables["countries"], "country"),
        "studios": select_valid_labels(tables["studios"], "studio"),
        "directors": select_valid_labels(directors(tables["crew"]), "name"),
    }
    count_dfs = {
        "n_actors": select_valid_labels(tables["actors"], "name"),
        "n_themes": select_valid_labels(tables["themes"], "theme"),
    }
    primary_languages = select_valid_labels(
        tables["languages"].filter(col("type") == "Primary"), "language"
    )

    def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
        return union_with_source_label(
            {name: df.toDF("id", "value") for name, df in sources.items()}, "kind"
        )

    def get_value(kind: str) -> Column:
        return when(col("kind") == kind, col("value"))

    labels = union_all(
        [
            lookup_join(union_sources(list_dfs), films.select("id"), ["id"]),
            union_sources({"primary_language": primary_languages}),
        ]
    )
    film_lists = (
        labels.distinct()
        .groupBy("id")
        .agg(
            *[
                sort_array(collect_list(get_value(name))).alias(name)
                for name in list_dfs
            ],
            F.min(get_value("primary_language")).alias("primary_language"),
        )
    )
    facts = union_all(
        [union_sources(count_dfs).distinct(), tables["releases"].select("id", "date")]
    )
    film_stats = facts.groupBy("id").agg(
        *[count(get_value(name)).alias(name) for name in count_dfs],
        F.min("date").alias("first_release"),
    )
    profile = films.join(film_lists, "id", "left").join(film_stats, "id", "left")
    return profile.withColumns(
        {name: coalesce(name, array()) for name in list_dfs}
    ).fillna(0, list(count_dfs))


def completeness_by_year(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the cleaned films per year that have a description, runtime, cast, director, theme, release, or all six."""
    # Compute the flags before staging to avoid shuffling descriptions.
    film_flags = {
        "n_description": is_present("description"),
        "n_length": col("minute").isNotNull(),
    }
    films = stg_movies(
        tables["movies"].withColumns(film_flags).select("id", "date", *film_flags)
    )
    child_tables = {
        "n_cast": select_valid_labels(tables["actors"], "name"),
        "n_director": select_valid_labels(directors(tables["crew"]), "name"),
        "n_theme": select_valid_labels(tables["themes"], "theme"),
        "n_release": drop_nulls(tables["releases"], ["id", "date"]),
    }
    child_flags_df = (
        union_with_source_label(
            {name: df.select("id") for name, df in child_tables.items()}, "kind"
        )
        .groupBy("id")
        .agg(*[bool_or(col("kind") == name).alias(name) for name in child_tables])
    )
    flag_columns = [*film_flags, *child_tables]
    counts = [count_if(name).alias(name) for name in flag_columns]
    return (
        films.join(child_flags_df, "id", "left")
        .fillna(False, list(child_tables))
        .groupBy("date")
        .agg(
            count("*").alias("cnt_movies"),
            *counts,
            count_if(least(*flag_columns)).alias("n_complete"),
        )
    )


def top_rated_by_genre_decade(
    films: DataFrame, genres: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` films by rating for each genre and decade, breaking ties by smallest id."""
    rated = films.filter(rating_or_null().isNotNull()).select(
        "id", "name", "rating", decade_of().alias("decade")
    )
    top_films = top_k_per_key(
        join_distinct_labels(rated, genres, "genre"),
        ["genre", "decade"],
        [desc("rating"), "id"],
        k,
        "place",
    )
    return top_films.select("genre", "decade", "place", "id", "name", "rating")


def studio_scorecard(films: DataFrame, studios: DataFrame) -> DataFrame:
    """Compute each studio's film count, active years, median runtime, mean rating and top-rated film."""
    studio_films = join_distinct_labels(
        films.withColumn("rating", rating_or_null()), studios, "studio"
    )
    sort_key = when(col("rating").isNotNull(), struct(-col("rating"), "id"))
    totals = studio_films.groupBy("studio").agg(
        count("*").alias("n_films"),
        F.min("date").alias("first_year"),
        F.max("date").alias("last_year"),
        avg("rating").alias("avg_rating"),
        min_by("id", sort_key).alias("best_film_id"),
    )
    medians = exact_quantiles(
        studio_films, ["studio"], "minute", {"median_minute": 0.5}
    )
    return totals.join(medians, "studio", "left").select(
        "studio",
        "n_films",
        "first_year",
        "last_year",
        "median_minute",
        "avg_rating",
        "best_film_id",
    )


def approx_runtime_quantiles(
    films: DataFrame, genres: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Count the films with a runtime in each genre and estimate runtime quantiles using mergeable sketches."""
    quantiles = percentile_approx("minute", list(RUNTIME_QUANTILES.values()), accuracy)
    return (
        join_distinct_labels(drop_nulls(films, ["minute"]), genres, "genre")
        .groupBy("genre")
        .agg(
            count("*").alias("n_films"),
            *[quantiles[i].alias(name) for i, name in enumerate(RUNTIME_QUANTILES)],
        )
    )
