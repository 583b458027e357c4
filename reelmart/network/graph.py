"""The bipartite film-actor graph, materialized for reuse by iterative jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from reelmart.operators.joins import lookup_join
from reelmart.operators.keys import count_by_key
from reelmart.runtime.scratch import materialize


@dataclass(frozen=True)
class CastGraph:
    """Materialized `actors` (actor, name, n_films) and `edges` (film, actor).

    `actor` is an integer surrogate key for the name, so iterations shuffle integers instead of strings.
    """

    actors: DataFrame
    edges: DataFrame

    @classmethod
    def from_credits(
        cls, credits: DataFrame, min_films: int = 1, in_name_order: bool = False
    ) -> "CastGraph":
        """Build the graph from distinct (id, name) rows, keeping actors with at least `min_films` films."""
        credits = materialize(
            credits.select(col("id").alias("film"), "name"), "credits"
        )
        film_counts = count_by_key(credits, ["name"], "n_films").filter(
            col("n_films") >= min_films
        )
        ordered = film_counts.orderBy("name") if in_name_order else film_counts
        actors = materialize(
            ordered.withColumn("actor", monotonically_increasing_id()), "actors"
        )
        return cls(
            actors,
            materialize(
                lookup_join(credits, actors, ["name"]).select("film", "actor"), "edges"
            ),
        )


def label_groups_by_min_name(members: DataFrame, label_col: str) -> DataFrame:
    """Return each `name` with `label_col` set to its group's minimum name and the group size in `<label_col>_size`."""
    groups = members.groupBy(label_col).agg(
        F.min("name").alias("_first"), count("*").alias(f"{label_col}_size")
    )
    return lookup_join(members, groups, [label_col]).select(
        "name", col("_first").alias(label_col), f"{label_col}_size"
    )
