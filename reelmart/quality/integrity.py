"""Audits for duplicate keys, referential integrity and mart reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from reelmart.functions.text import empty_to_null
from reelmart.operators.joins import lookup_join
from reelmart.operators.keys import count_by_key, with_key_count
from reelmart.operators.rows import (
    create_literal_df,
    union_all,
    union_with_source_label,
)
from reelmart.quality.checks import unique, unique_combination
from reelmart.quality.profiles import sum_where
from reelmart.runtime.scratch import materialize_measured

_MEAN_TOLERANCE = 1e-9


class ReconciliationError(RuntimeError):
    """Raised when the marts are inconsistent with the raw films or with each other."""


def find_duplicate_ids(movies: DataFrame) -> DataFrame:
    """Return the non-unique ids. `n_versions` is 1 for exact duplicates and higher for conflicting records."""
    versions = count_by_key(
        lookup_join(movies, unique(movies, "id"), ["id"], "left_semi"),
        movies.columns,
        "n",
    )
    return versions.groupBy("id").agg(
        F.sum("n").alias("n_records"),
        count("*").alias("n_versions"),
        sum_where(col("date").isNotNull(), "n").alias("n_dated"),
    )


def find_duplicate_release_keys(releases: DataFrame) -> DataFrame:
    """Return duplicate (id, country, date, type) release keys with their number of distinct age ratings."""
    n_ratings = count_distinct(empty_to_null("rating")).alias("n_ratings")
    return unique_combination(releases, ["id", "country", "date", "type"], n_ratings)


def build_foreign_key_report(
    movies: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each child table's rows whose id is null, orphaned, ambiguous, or references an undated or valid film."""
    child_ids = union_with_source_label(
        {name: df.select("id") for name, df in child_tables.items()}
    )
    film_counts = movies.groupBy("id").agg(
        count("*").alias("n_films"), count("date").alias("n_dated")
    )
    joined_df = count_by_key(child_ids, ["table_name", "id"], "n").join(
        film_counts, "id", "left"
    )
    zero_counts = create_literal_df(
        movies.sparkSession,
        [(name, 0) for name in child_tables],
        "table_name string, n bigint",
    )
    n_films = col("n_films")
    n_dated = col("n_dated")
    conditions = {
        "n_null_id": col("id").isNull(),
        "n_orphan": col("id").isNotNull() & n_films.isNull(),
        "n_ambiguous": n_films > 1,
        "n_undated": (n_films == 1) & (n_dated == 0),
        "n_linked": (n_films == 1) & (n_dated == 1),
    }
    counts = [
        sum_where(condition, "n").alias(name) for name, condition in conditions.items()
    ]
    return (
        union_all([joined_df, zero_counts])
        .groupBy("table_name")
        .agg(F.sum("n").alias("n_rows"), *counts)
    )


def reconcile_marts(
    movies: DataFrame, year_mart: DataFrame, year_theme_mart: DataFrame, max_year: int
) -> DataFrame:
    """Compare each year's raw film counts with the metrics of both marts, and raise on any mismatch."""
    raw_counts = (
        with_key_count(movies.select("id", "date"), ["id"])
        .groupBy("date")
        .agg(count("*").alias("n_raw"), count_if(col("id_count") > 1).alias("n_reused"))
    )
    metrics = union_all(
        [
            raw_counts,
            year_mart.withColumnRenamed("cnt_movies", "n_yearly"),
            year_theme_mart.withColumnRenamed("cnt_movies", "n_themed"),
        ]
    )
    metrics_by_year = metrics.groupBy("date").agg(
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_raw", "n_reused", "n_yearly", "n_themed")
        ],
        F.max("avg_length_min").alias("avg_yearly"),
        try_divide(F.sum("total_length_min"), F.sum("cnt_movies_w_length")).alias(
            "avg_themed"
        ),
    )
    is_mismatch = ~_metrics_match(max_year)
    example = F.min(when(is_mismatch, to_json(struct(*metrics_by_year.columns))))
    report, mismatch_stats = materialize_measured(
        metrics_by_year,
        "reconciliation",
        n_wrong=count(when(is_mismatch, 1)),
        example=example,
    )
    if mismatch_stats["n_wrong"]:
        raise ReconciliationError(
            f"the marts disagree in {mismatch_stats['n_wrong']} years, such as {mismatch_stats['example']}"
        )
    return report


def _metrics_match(max_year: int) -> Column:
    n_clean = when(col("date").isNotNull(), col("n_raw") - col("n_reused")).otherwise(0)
    in_theme_mart = col("date") <= max_year
    expected = when(in_theme_mart, col("avg_yearly"))
    actual = col("avg_themed")
    means_match = coalesce(
        F.abs(expected - actual) <= _MEAN_TOLERANCE * F.abs(expected),
        expected.eqNullSafe(actual),
    )
    return (
        (col("n_yearly") == n_clean)
        & (col("n_themed") == when(in_theme_mart, n_clean).otherwise(0))
        & means_match
    )
