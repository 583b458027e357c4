"""Audits that identify values to fix in the source data or the lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    posexplode,
    when,
)

from reelmart.functions.text import normalize_text, is_present
from reelmart.models.staging import add_theme_group
from reelmart.operators.joins import lookup_join
from reelmart.operators.keys import drop_non_unique_keys, first_per_key, count_by_key
from reelmart.operators.quantiles import exact_quantiles
from reelmart.operators.rows import drop_nulls
from reelmart.runtime.scratch import materialize

# Tukey's outer fences: a runtime more than this many interquartile ranges beyond a quartile is an outlier.
OUTER_FENCE = 3.0


def find_unmapped_themes(themes: DataFrame, theme_groups: DataFrame) -> DataFrame:
    """Return the themes missing from the lookup, with a `suggested_group` where the normalized spelling matches."""
    unmapped_themes = (
        lookup_join(themes, theme_groups, ["theme"], "left_anti")
        .groupBy("theme")
        .agg(count("*").alias("n_rows"), count_distinct("id").alias("n_films"))
    )
    suggestions = (
        theme_groups.withColumn("folded", normalize_text("theme"))
        .groupBy("folded")
        .agg(F.min("theme_group").alias("suggested_group"))
    )
    return (
        unmapped_themes.withColumn("folded", normalize_text("theme"))
        .join(suggestions, "folded", "left")
        .drop("folded")
    )


def suggest_theme_mappings(
    film_themes: DataFrame, theme_groups: DataFrame
) -> DataFrame:
    """For each unmapped theme, suggest the group that co-occurs with it on the most films through a mapped theme.

    `film_themes` holds distinct (id, theme) rows. `n_supporting` of the theme's `n_films` have the suggested group.
    """
    joined_df = materialize(
        lookup_join(film_themes, theme_groups, ["theme"], "left"), "themes"
    )
    unmapped_themes = joined_df.filter(isnull("theme_group")).select("id", "theme")
    film_groups = (
        drop_nulls(joined_df, ["theme_group"]).select("id", "theme_group").distinct()
    )
    cooccurrence_counts = count_by_key(
        lookup_join(unmapped_themes, film_groups, ["id"]),
        ["theme", "theme_group"],
        "n_supporting",
    )
    top_groups = first_per_key(
        cooccurrence_counts, ["theme"], [-col("n_supporting"), "theme_group"]
    )
    suggestions = top_groups.withColumnRenamed("theme_group", "suggested_group")
    return count_by_key(unmapped_themes, ["theme"], "n_films").join(
        suggestions, "theme", "left"
    )


def compare_lookup_revisions(
    themes: DataFrame, current_lookup: DataFrame, revised_lookup: DataFrame
) -> DataFrame:
    """Count each theme group's films under the current and revised lookups, and how many it would gain and lose."""
    with_old_group = add_theme_group(
        drop_nulls(themes, ["id"]), current_lookup
    ).withColumnRenamed("theme_group", "old_group")
    with_both_groups = add_theme_group(with_old_group, revised_lookup)
    exploded_df = with_both_groups.select(
        "id", posexplode(array("old_group", "theme_group")).alias("side", "theme_group")
    )
    in_current = col("had")
    in_revised = col("has")
    return (
        exploded_df.groupBy("id", "theme_group")
        .agg(
            bool_or(col("side") == 0).alias("had"),
            bool_or(col("side") == 1).alias("has"),
        )
        .groupBy("theme_group")
        .agg(
            count_if(in_current).alias("n_before"),
            count_if(in_revised).alias("n_after"),
            count_if(in_revised & ~in_current).alias("n_gained"),
            count_if(in_current & ~in_revised).alias("n_lost"),
        )
    )


def find_duplicate_film_candidates(films: DataFrame) -> DataFrame:
    """Return films that share a year and normalized title, with each group's smallest id and size."""
    normalized_films = (
        drop_nulls(films, ["id"])
        .withColumn("folded", normalize_text("name"))
        .filter(is_present("folded"))
    )
    title_groups = normalized_films.groupBy("folded", "date").agg(
        F.min("id").alias("keep_id"), count("*").alias("set_size")
    )
    duplicates = lookup_join(
        normalized_films, title_groups.filter(col("set_size") > 1), ["folded", "date"]
    )
    return duplicates.select("id", "name", "date", "keep_id", "set_size")


def find_spelling_variants(
    df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return a column's spelling variants with their canonical spelling (`usual_<column>`) and both row counts.

    The canonical spelling is the most frequent in each `within` group, with ties broken by sort order.
    Spellings are counted first, so each is normalized only once.
    """
    counts_df = (
        count_by_key(df, [*within, column])
        .withColumn("folded", normalize_text(column))
        .filter(is_present("folded"))
    )
    spellings = materialize(counts_df, "spellings")
    group_keys = [*within, "folded"]
    canonical_column = f"usual_{column}"
    canonical_spellings = first_per_key(spellings, group_keys, [-col("n_rows"), column])
    return (
        lookup_join(
            spellings,
            canonical_spellings.withColumnsRenamed(
                {column: canonical_column, "n_rows": "n_usual_rows"}
            ),
            group_keys,
        )
        .filter(col(column) != col(canonical_column))
        .select(*within, column, canonical_column, "n_rows", "n_usual_rows")
    )


def find_runtime_outliers(
    films: DataFrame, iqr_multiplier: float = OUTER_FENCE
) -> DataFrame:
    """Return films whose runtime is outside the Tukey fences for their year, with the quartiles and the `side`."""
    quartiles = exact_quantiles(films, ["date"], "minute", {"q1": 0.25, "q3": 0.75})
    runtime = col("minute")
    margin = iqr_multiplier * (col("q3") - col("q1"))
    side = when(runtime < col("q1") - margin, "short").when(
        runtime > col("q3") + margin, "long"
    )
    films_with_quartiles = lookup_join(
        drop_nulls(films, ["minute"]), quartiles, ["date"]
    )
    return drop_nulls(films_with_quartiles.withColumn("side", side), ["side"])


def infer_release_years(movies: DataFrame, releases: DataFrame) -> DataFrame:
    """Suggest the earliest release year, with supporting stats, for films staging drops only for a missing year."""
    undated_films = drop_non_unique_keys(
        movies.select("id", "name", "date"), ["id"]
    ).filter(col("date").isNull())
    release_stats = (
        drop_nulls(releases, ["id", "date"])
        .groupBy("id")
        .agg(F.min("date").alias("first_release"), count("*").alias("n_releases"))
    )
    year = F.year("first_release").alias("suggested_year")
    return undated_films.join(release_stats, "id").select(
        "id", "name", year, "first_release", "n_releases"
    )
