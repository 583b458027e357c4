"""The bipartite k-core of the cast network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from reelmart.network.graph import CastGraph
from reelmart.operators.joins import laid_out
from reelmart.operators.keys import count_by_key
from reelmart.runtime.scratch import materialize_measured

MIN_FILMS = 5
MIN_CAST = 5


def find_network_core(
    credits: DataFrame, min_films: int = MIN_FILMS, min_cast: int = MIN_CAST
) -> DataFrame:
    """Find the largest subgraph with at least `min_films` films per actor and `min_cast` actors per film.

    Returns each core actor's `name`, film count within the core (`n_core_films`) and total film count (`n_films`).
    Films and actors below their minimum degree are pruned alternately until convergence. Only pruned nodes send degree
    decrements to their neighbours, so each edge is traversed at most once per direction across all iterations.
    """
    graph = CastGraph.from_credits(credits, min_films)
    min_degree = {"film": min_cast, "actor": min_films}

    def materialize_degrees(degrees: DataFrame, side: str) -> tuple[DataFrame, int]:
        df, metrics = materialize_measured(
            degrees, "counts", n_short=count_if(col("n") < min_degree[side])
        )
        return df, metrics["n_short"]

    with laid_out(graph.edges, "actor") as join_on_actor, laid_out(
        graph.edges, "film"
    ) as join_on_film:
        join_edges = {"film": join_on_film, "actor": join_on_actor}
        degrees = {"actor": graph.actors.select("actor", col("n_films").alias("n"))}
        degrees["film"], n_to_prune = materialize_degrees(
            count_by_key(graph.edges, ["film"], "n"), "film"
        )
        side, other_side = "film", "actor"
        while n_to_prune:
            pruned = degrees[side].filter(col("n") < min_degree[side]).select(side)
            decrements = join_edges[side](pruned).select(other_side, lit(-1).alias("n"))
            remaining = degrees[other_side].filter(col("n") >= min_degree[other_side])
            # Previously pruned nodes have only decrements, so their sum is negative and they are filtered out.
            updated = (
                remaining.union(decrements)
                .groupBy(other_side)
                .agg(F.sum("n").alias("n"))
                .filter(col("n") >= 0)
            )
            degrees[other_side], n_to_prune = materialize_degrees(updated, other_side)
            side, other_side = other_side, side
    core = degrees["actor"].filter(col("n") >= min_films)
    return core.join(graph.actors, "actor").select(
        "name", col("n").alias("n_core_films"), "n_films"
    )
