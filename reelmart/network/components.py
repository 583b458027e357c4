"""Connected components of the cast network."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from reelmart.network.graph import CastGraph, label_groups_by_min_name
from reelmart.operators.components import connected_components, pick_random_node
from reelmart.operators.joins import lookup_join
from reelmart.runtime.scratch import materialize_if_large, scratch_scope


def find_cast_components(graph: CastGraph) -> DataFrame:
    """Return each actor's `name`, `component` (labelled by its minimum name) and `component_size`."""
    with scratch_scope(graph.edges.sparkSession) as keep_result:
        # Linking a cast to one representative gives the same connectivity as linking all its pairs.
        representatives = graph.edges.groupBy("film").agg(
            pick_random_node("actor").alias("b")
        )
        actor_edges = lookup_join(graph.edges, representatives, ["film"]).select(
            col("actor").alias("a"), "b"
        )
        labels = connected_components(materialize_if_large(actor_edges, "links")).toDF(
            "actor", "label"
        )
        labelled = graph.actors.join(labels, "actor", "left")
        members = keep_result(
            labelled.select("name", coalesce("label", "actor").alias("component"))
        )
    return label_groups_by_min_name(members, "component")
