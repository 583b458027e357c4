"""The staging layer: validated films and one theme group per film."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from reelmart.functions.randomness import DEFAULT_SEED
from reelmart.functions.text import is_present
from reelmart.operators.joins import (
    UNCOUNTED,
    HotKeys,
    MaterializedLookup,
    find_hot_keys,
    lookup_join,
    map_category,
)
from reelmart.operators.keys import (
    deduplicate_rows,
    distinct_values,
    drop_non_unique_keys,
    count_by_key,
    with_key_count,
)
from reelmart.operators.rows import drop_nulls, select_except
from reelmart.operators.sampling import sample_one_per_key
from reelmart.runtime.sizing import has_small_input

# Fallback group for themes missing from the lookup table.
DEFAULT_GROUP = "Other"


def stg_movies(movies: DataFrame) -> DataFrame:
    """Return the clean films: those with a release year and a unique id.

    Uniqueness is checked first, so a dated film that shares its id with an undated one is also dropped.
    """
    return drop_nulls(drop_non_unique_keys(movies, ["id"]), ["date"])


def rejected_movies(movies: DataFrame) -> DataFrame:
    """Return the rows that `stg_movies` drops, with their `id_count` and rejection `reason`."""
    is_duplicate = col("id_count") > 1
    is_undated = col("date").isNull()
    reason = (
        when(is_duplicate & is_undated, "both")
        .when(is_duplicate, "reused_id")
        .otherwise("no_year")
    )
    return (
        with_key_count(movies, ["id"])
        .filter(is_duplicate | is_undated)
        .withColumn("reason", reason)
    )


def stg_themes(themes: DataFrame) -> DataFrame:
    """Deduplicate each film's themes."""
    return deduplicate_rows(themes)


def add_theme_group(themes: DataFrame, theme_groups: DataFrame) -> DataFrame:
    """Add `theme_group` by exact match on the theme, falling back to the default group."""
    return map_category(
        themes, theme_groups, on="theme", value="theme_group", default=DEFAULT_GROUP
    )


def get_film_theme_groups(themes: DataFrame, theme_groups: DataFrame) -> DataFrame:
    """Map themes to their groups and return the distinct (id, theme_group) pairs."""
    return distinct_values(add_theme_group(themes, theme_groups), ["id", "theme_group"])


def count_themes_per_film_group(
    themes: DataFrame, theme_groups: DataFrame
) -> DataFrame:
    """Count the distinct themes per (id, theme_group) pair as `n_themes`."""
    return count_by_key(
        add_theme_group(stg_themes(themes), theme_groups),
        ["id", "theme_group"],
        "n_themes",
    )


def stg_theme_singles(
    themes: DataFrame, theme_groups: DataFrame, seed: int | None = DEFAULT_SEED
) -> DataFrame:
    """Sample one theme group per film as `theme`, so that theme marts do not double count films.

    Sampling is uniform over a film's distinct groups, however many themes or duplicate rows map to each. Raw and
    staged themes therefore give the same result, and passing raw themes avoids a shuffle.
    """
    groups = select_except(add_theme_group(themes, theme_groups), ["theme"])
    return sample_one_per_key(groups, ["id"], seed).select(
        "id", col("theme_group").alias("theme")
    )


def select_valid_labels(child: DataFrame, column: str) -> DataFrame:
    """Select (id, column) from the child table rows where both are present. Does not deduplicate."""
    return child.filter(col("id").isNotNull() & is_present(column)).select("id", column)


def join_distinct_labels(films: DataFrame, child: DataFrame, column: str) -> DataFrame:
    """Join each film to its distinct values of a child table's column."""
    return lookup_join(select_valid_labels(child, column), films, ["id"]).distinct()


def drop_hot_orphans(
    child: DataFrame, films: DataFrame, hot: HotKeys = UNCOUNTED
) -> DataFrame:
    """Drop child rows whose id is null or is a hot key with no matching film, such as an exporter's fallback id.

    A join to the films would also drop them, but they would force it to be salted, so a later aggregation by film
    would need another shuffle. Pass precomputed `hot` keys to skip counting the table's ids.
    """
    child = drop_nulls(child, ["id"])
    if hot is UNCOUNTED:
        hot = (
            None
            if has_small_input(child) or has_small_input(films)
            else find_hot_keys(child, ["id"])
        )
    if hot is None:
        return child
    orphan_ids = MaterializedLookup(
        hot.select("id").subtract(films.join(hot, "id", "left_semi").select("id"))
    )
    return child.join(orphan_ids.rows, "id", "left_anti").select(*child.columns)


def directors(crew: DataFrame) -> DataFrame:
    """Filter the crew table to director credits."""
    return crew.filter(col("role") == "Director")
