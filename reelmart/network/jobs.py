"""Jobs on the cast network of the clean films in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.models.catalogue import Catalogue
from reelmart.network import communities, components, core, distances, influence
from reelmart.network.graph import CastGraph
from reelmart.operators.pairs import find_similar_sets
from reelmart.runtime.scratch import materialize


def cast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the cast network: sets of actors linked through shared films."""
    return components.find_cast_components(
        CastGraph.from_credits(Catalogue(spark, data_dir).credits())
    )


def actor_influence(
    spark: SparkSession, data_dir: str, tolerance: float = influence.TOLERANCE
) -> DataFrame:
    """Score actors by PageRank centrality in the cast network."""
    graph = CastGraph.from_credits(Catalogue(spark, data_dir).credits())
    return influence.compute_actor_influence(graph, tolerance=tolerance)


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every actor's distance, in shared films, from the actor with the most films."""
    return distances.compute_degrees_of_separation(
        CastGraph.from_credits(Catalogue(spark, data_dir).credits())
    )


def cast_network_core(
    spark: SparkSession,
    data_dir: str,
    min_films: int = core.MIN_FILMS,
    min_cast: int = core.MIN_CAST,
) -> DataFrame:
    """Extract the bipartite k-core of the cast network, in which every actor and film meets a minimum degree."""
    return core.find_network_core(
        Catalogue(spark, data_dir).credits(), min_films, min_cast
    )


def collaboration_communities(
    spark: SparkSession, data_dir: str, min_films: int = communities.MIN_SHARED_FILMS
) -> DataFrame:
    """Detect communities of actors who frequently work together."""
    return communities.detect_collaboration_communities(
        Catalogue(spark, data_dir).credits(), min_films
    )


def similar_films_by_cast(
    spark: SparkSession, data_dir: str, threshold: float = 0.6, min_cast: int = 5
) -> DataFrame:
    """Find all pairs of films with nearly the same cast: likely duplicates, alternate cuts or sequels."""
    credits = materialize(Catalogue(spark, data_dir).credits(), "credits")
    return find_similar_sets(credits, "id", "name", threshold, min_cast).toDF(
        "id_a", "id_b", "n_shared", "similarity"
    )
