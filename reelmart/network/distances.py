"""Shortest-path distances, in shared films, from the actor with the most films."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from reelmart.network.graph import CastGraph
from reelmart.operators.joins import laid_out
from reelmart.runtime.scratch import new_scratch_path
from reelmart.sinks.lake import write_parquet

_LEVELS_SCHEMA = "actor bigint, via_id bigint, distance int"


def compute_degrees_of_separation(graph: CastGraph) -> DataFrame:
    """Return each actor's `name`, `distance` from the actor with the most films, and connecting film (`via_id`).

    `distance` and `via_id` are null for unreachable actors. Uses breadth-first search with no depth limit. Each level
    is written once. A level's neighbours are at most one level back, so an iteration never reads older levels.
    """
    spark = graph.actors.sparkSession
    levels_path = new_scratch_path(spark, "distances")

    def read_level(distance: int) -> DataFrame:
        return spark.read.schema("actor bigint").parquet(
            f"{levels_path}/distance={distance}"
        )

    source_actor = graph.actors.orderBy(desc("n_films"), "name").limit(1)
    discovered, distance = (
        source_actor.select("actor", lit(None).cast("bigint").alias("via_id")),
        0,
    )
    with laid_out(graph.edges, "actor") as join_on_actor, laid_out(
        graph.edges, "film"
    ) as join_on_film:
        while write_parquet(discovered, f"{levels_path}/distance={distance}"):
            frontier = read_level(distance)
            films = join_on_actor(frontier).select("film").distinct()
            neighbours = (
                join_on_film(films).groupBy("actor").agg(F.min("film").alias("via_id"))
            )
            visited = frontier.union(read_level(distance - 1)) if distance else frontier
            discovered, distance = (
                neighbours.join(visited, "actor", "left_anti"),
                distance + 1,
            )
    levels = spark.read.schema(_LEVELS_SCHEMA).parquet(levels_path)
    return graph.actors.join(levels, "actor", "left").select(
        "name", "distance", "via_id"
    )
