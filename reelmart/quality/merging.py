"""Merge duplicate films and remap their rows in the child tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnan,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    when,
)

from reelmart.functions.text import normalize_text, is_present
from reelmart.models.staging import drop_hot_orphans
from reelmart.operators.components import connected_components
from reelmart.operators.joins import (
    UNCOUNTED,
    HotKeys,
    MaterializedLookup,
    find_hot_keys,
    lookup_join,
)
from reelmart.operators.keys import count_by_key
from reelmart.runtime.scratch import materialize, scratch_scope
from reelmart.runtime.sizing import has_small_input


def resolve_surviving_ids(films: DataFrame, actors: DataFrame) -> DataFrame:
    """Map each film's `id` to its `surviving_id`, the smallest id in its connected component.

    Two films are linked if they share a year, a normalized title and an actor. Ids must be unique.
    """
    with scratch_scope(films.sparkSession) as keep:
        normalized_films = materialize(
            films.select("id", "date", normalize_text("name").alias("title")), "titles"
        )
        titles = normalized_films.filter(is_present("title"))
        duplicate_titles = count_by_key(titles, ["date", "title"]).filter(
            col("n_rows") > 1
        )
        title_keys = materialize(
            duplicate_titles.withColumn("title_key", monotonically_increasing_id()),
            "repeated",
        )
        candidates = MaterializedLookup(
            lookup_join(titles, title_keys, ["date", "title"]).select("id", "title_key")
        )
        # A broadcast join doesn't shuffle the cast rows, so it is unaffected by skew and needs no hot key detection.
        cast = drop_hot_orphans(
            actors.filter(is_present("name")),
            normalized_films,
            None if candidates.fits else UNCOUNTED,
        )
        credits = materialize(candidates.attach_to(cast, ["id"]).distinct(), "credits")
        match_keys = ["title_key", "name"]
        min_ids = credits.groupBy(*match_keys).agg(F.min("id").alias("b"))
        edges = materialize(
            lookup_join(credits, min_ids, match_keys)
            .select(col("id").alias("a"), "b")
            .distinct()
        )

        components = connected_components(edges).toDF("id", "label")
        component_min_ids = lookup_join(
            components,
            components.groupBy("label").agg(F.min("id").alias("smallest")),
            ["label"],
        )
        return keep(
            normalized_films.join(component_min_ids, "id", "left").select(
                "id", coalesce("smallest", "id").alias("surviving_id")
            )
        )


def merge_tables(
    films: DataFrame, child_tables: Mapping[str, DataFrame], id_mapping: DataFrame
) -> dict[str, DataFrame]:
    """Return merged `movies`, the `film_ids` mapping and remapped child tables, computing the changed ids once."""
    remappings = _get_id_remappings(id_mapping)
    return {
        "movies": merge_film_records(films, id_mapping, remappings),
        "film_ids": id_mapping,
        **remap_child_tables(child_tables, id_mapping, remappings),
    }


def merge_film_records(
    films: DataFrame,
    id_mapping: DataFrame,
    remappings: MaterializedLookup | None = None,
) -> DataFrame:
    """Return one film per surviving id with its `merged_ids`. Missing values come from the smallest id that has one."""

    def pick_first_valid(name: str, is_valid: Column) -> Column:
        return min_by(name, when(is_valid, col("entered_as"))).alias(name)

    records = _with_surviving_id(
        films, remappings or _get_id_remappings(id_mapping)
    ).withColumnRenamed("id", "entered_as")
    return records.groupBy(col("surviving_id").alias("id")).agg(
        sort_array(collect_list("entered_as")).alias("merged_ids"),
        *[pick_first_valid(name, lit(True)) for name in ("name", "date")],
        *[
            pick_first_valid(name, is_present(name))
            for name in ("tagline", "description")
        ],
        pick_first_valid("minute", isnotnull("minute")),
        pick_first_valid("rating", isnotnull("rating") & ~isnan("rating")),
    )


def remap_child_tables(
    child_tables: Mapping[str, DataFrame],
    id_mapping: DataFrame,
    remappings: MaterializedLookup | None = None,
) -> dict[str, DataFrame]:
    """Remap each child table to the surviving ids and deduplicate it. Rows with no matching film are dropped."""
    remappings, film_ids = remappings or _get_id_remappings(
        id_mapping
    ), id_mapping.select("id")

    def detect_hot_ids(df: DataFrame) -> DataFrame | None:
        return (
            None
            if has_small_input(df) or has_small_input(film_ids)
            else find_hot_keys(df, ["id"])
        )

    def remap_table(df: DataFrame) -> DataFrame:
        # Check the original ids for skew only if joining to the remappings requires a shuffle.
        hot_ids = None if remappings.fits else detect_hot_ids(df)
        joined_df = _with_surviving_id(
            drop_hot_orphans(df, film_ids, hot_ids), remappings, hot_ids
        )
        # Remap ids first, so the film join and the deduplication share one shuffle by id.
        remapped_df = joined_df.withColumn("id", col("surviving_id")).select(
            *df.columns
        )
        hot_ids = detect_hot_ids(remapped_df)
        filtered_df = drop_hot_orphans(remapped_df, film_ids, hot_ids)
        return lookup_join(
            filtered_df, film_ids, ["id"], hot=_filter_hot_film_ids(hot_ids, film_ids)
        ).distinct()

    return {name: remap_table(df) for name, df in child_tables.items()}


def _filter_hot_film_ids(
    hot_ids: DataFrame | None, film_ids: DataFrame
) -> DataFrame | None:
    """Return the hot ids that match a film. Only these remain hot after orphans are dropped."""
    if hot_ids is None:
        return None
    matched_ids = MaterializedLookup(film_ids.join(hot_ids, "id"))
    return matched_ids.rows if matched_ids.n_rows else None


def _get_id_remappings(id_mapping: DataFrame) -> MaterializedLookup:
    """Return a lookup, usually small, of the ids that differ from their surviving id."""
    return MaterializedLookup(id_mapping.filter(col("id") != col("surviving_id")))


def _with_surviving_id(
    df: DataFrame, remappings: MaterializedLookup, hot_ids: HotKeys = UNCOUNTED
) -> DataFrame:
    joined_df = lookup_join(
        df, remappings.rows, ["id"], "left", hot=None if remappings.fits else hot_ids
    )
    return joined_df.withColumn("surviving_id", coalesce("surviving_id", "id"))
