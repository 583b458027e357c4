"""Dashboard metrics. Functions that take a mart read a few pre-aggregated rows per year, not film-level data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    grouping_id,
    lit,
    rank,
    try_divide,
    when,
)

from reelmart.functions.values import decade_of
from reelmart.models.marts import DEFAULT_MAX_YEAR, left_join_labels, runtime_aggregates
from reelmart.models.staging import select_valid_labels
from reelmart.operators.joins import join_in_tiles, lookup_join
from reelmart.operators.keys import count_by_key
from reelmart.operators.rows import filter_at_most
from reelmart.runtime.scratch import materialize


def _release_year() -> Column:
    return col("date").cast("bigint")


def theme_rollup(mart: DataFrame) -> DataFrame:
    """Cube the year-theme mart by decade and theme. `level` distinguishes subtotal rows from null values."""
    level = get(
        lit(["decade_theme", "decade", "theme", "total"]), grouping_id().cast("int")
    )
    return (
        mart.withColumn("decade", decade_of())
        .cube("decade", "theme")
        .agg(
            level.alias("level"),
            F.sum("cnt_movies").alias("cnt_movies"),
            try_divide(F.sum("total_length_min"), F.sum("cnt_movies_w_length")).alias(
                "avg_length_min"
            ),
        )
        .select("level", "decade", "theme", "cnt_movies", "avg_length_min")
    )


def theme_share_by_year(mart: DataFrame) -> DataFrame:
    """Compute each theme's yearly share of films, rank and previous-year share, excluding films without a theme."""
    year_window = Window.partitionBy("date")
    prev_year_window = (
        Window.partitionBy("theme").orderBy(_release_year()).rangeBetween(-1, -1)
    )
    return (
        mart.filter(col("theme").isNotNull())
        .select(
            "date",
            "theme",
            "cnt_movies",
            (col("cnt_movies") / F.sum("cnt_movies").over(year_window)).alias("share"),
            rank().over(year_window.orderBy(desc("cnt_movies"))).alias("theme_rank"),
        )
        .withColumn("previous_share", F.max("share").over(prev_year_window))
    )


def weighted_year_theme(
    films: DataFrame, theme_groups: DataFrame, max_year: int = DEFAULT_MAX_YEAR
) -> DataFrame:
    """Compute the year-theme mart's expected value without sampling: a film in `k` groups has weight `1/k` in each."""
    labelled = left_join_labels(filter_at_most(films, "date", max_year), theme_groups)
    weight = 1 / greatest("n_labels", lit(1))
    runtime_weight = when(col("minute").isNotNull(), weight)
    return labelled.groupBy("date", col("theme_group").alias("theme")).agg(
        count("*").alias("n_films"),
        F.sum(weight).alias("weighted_movies"),
        (F.sum(weight * col("minute")) / F.sum(runtime_weight)).alias("avg_length_min"),
    )


def yearly_trend(films: DataFrame) -> DataFrame:
    """Compute the yearly film count, year-over-year change, running total and five-year moving average runtime."""
    yearly_totals = films.groupBy("date").agg(*runtime_aggregates())
    # One row per year, so the window needs no partitioning.
    year_window = Window.orderBy(_release_year())
    five_year_window = year_window.rangeBetween(-4, 0)
    prev_year_count = coalesce(
        F.sum("cnt_movies").over(year_window.rangeBetween(-1, -1)), lit(0)
    )
    minutes, n_runtimes = (
        F.sum(name).over(five_year_window)
        for name in ("total_length_min", "cnt_movies_w_length")
    )
    return yearly_totals.select(
        "date",
        "cnt_movies",
        (col("cnt_movies") - prev_year_count).alias("yearly_change"),
        F.sum("cnt_movies").over(year_window).alias("cumulative_movies"),
        try_divide(minutes, n_runtimes).alias("avg_length_5y"),
    )


def country_language_cube(
    films: DataFrame, countries: DataFrame, languages: DataFrame
) -> DataFrame:
    """Count distinct films by country, language and decade, with all subtotals. Rolled-up dimensions are null.

    Each film gets one extra null country and one extra null language, meaning "any". It then appears exactly once in
    each of its cube cells, so plain counts can replace eight distinct counts.
    """

    def build_dimension(child_df: DataFrame, column: str) -> DataFrame:
        labels = lookup_join(
            select_valid_labels(child_df, column),
            films.select("id", decade_of().alias("decade")),
            ["id"],
        )
        return materialize(
            labels.withColumn(column, _explode_with_null(column)).distinct(), column
        )

    cells = join_in_tiles(
        build_dimension(countries, "country"),
        build_dimension(languages, "language").drop("decade"),
        "id",
    )
    dimensions = ["country", "language", "decade"]
    by_decade = count_by_key(cells, dimensions, "n").withColumn(
        "decade", _explode_with_null("decade")
    )
    return by_decade.groupBy(*dimensions).agg(F.sum("n").alias("cnt_movies"))


def _explode_with_null(column: str) -> Column:
    return explode(array(column, lit(None)))
