"""The main layer: aggregates of the clean films that dashboards read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from reelmart.functions.values import rating_or_null
from reelmart.models.staging import select_valid_labels
from reelmart.operators.joins import attach_category, lookup_join
from reelmart.operators.keys import count_by_key
from reelmart.operators.rows import union_all, filter_at_most

# Later years hold announced films only, and are left out of the marts by category.
DEFAULT_MAX_YEAR = 2024

YEAR_THEME_SCHEMA = "date int, theme string, cnt_movies bigint, total_length_min bigint, cnt_movies_w_length bigint"


def runtime_aggregates() -> list[Column]:
    """A count, and a sum and count of the known lengths, from which means can be rolled up exactly."""
    return [
        count("*").alias("cnt_movies"),
        F.sum("minute").alias("total_length_min"),
        count("minute").alias("cnt_movies_w_length"),
    ]


def movies_by_year(films: DataFrame) -> DataFrame:
    """Film count and mean known length per release year, in order and with no cutoff."""
    measures = [count("*").alias("cnt_movies"), avg("minute").alias("avg_length_min")]
    return films.groupBy("date").agg(*measures).orderBy("date")


def build_themed_films(
    films: DataFrame, singles: DataFrame, max_year: int = DEFAULT_MAX_YEAR
) -> DataFrame:
    """The films up to `max_year`, each with its picked `theme`: null, not the default group, without themes."""
    return attach_category(filter_at_most(films, "date", max_year), singles, on="id")


def movies_by_year_theme(
    films: DataFrame, singles: DataFrame, max_year: int = DEFAULT_MAX_YEAR
) -> DataFrame:
    """Film count and total length per release year and picked theme group."""
    return (
        build_themed_films(films, singles, max_year)
        .groupBy("date", "theme")
        .agg(*runtime_aggregates())
    )


def left_join_labels(films: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per film and label, or one with a null label for a film that has none, with the film's `n_labels`.

    `labels` holds distinct (id, label) rows. A left join from the films would put the many labels of one film on the
    side that cannot be split, so the labelled and the unlabelled films are found apart.
    """
    sized = films.join(count_by_key(labels, ["id"], "n_labels"), "id", "left")
    unlabelled = sized.filter(col("n_labels").isNull()).withColumn("n_labels", lit(0))
    return union_all([lookup_join(labels, sized, ["id"]), unlabelled])


def movies_by_year_genre(
    films: DataFrame, genres: DataFrame, max_year: int = DEFAULT_MAX_YEAR
) -> DataFrame:
    """Count, length and mean rating per year and genre. A film counts once under each of its genres."""
    labelled = left_join_labels(
        filter_at_most(films, "date", max_year),
        select_valid_labels(genres, "genre").distinct(),
    )
    return labelled.groupBy("date", "genre").agg(
        *runtime_aggregates(), avg(rating_or_null()).alias("avg_rating")
    )
