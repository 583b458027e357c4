"""Connected components of a graph given as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from reelmart.runtime.scratch import (
    materialize,
    materialize_if_large,
    materialize_measured,
    scratch_scope,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` in the undirected (a, b) edges a `label`: a representative node of its component.

    Uses randomized graph contraction (after Boegeholz et al., ICDE 2020), ignoring self-loops. Each node points to the
    first node of its neighbourhood in hash order and takes that node's pointer as its label. Nodes with the same label
    are then merged. The graph shrinks geometrically, so even a million-node chain needs only about 14 iterations.

    `edges` is read twice. Large joins are between materialized tables, so adaptive execution handles skew from hubs.
    """
    with scratch_scope(edges.sparkSession) as keep_result:
        edges, contractions = edges.filter(col("a") != col("b")), []
        while True:
            labels = materialize(_assign_labels(edges), "labels")
            contractions.append(labels)
            edges, metrics = materialize_measured(
                _contract_graph(edges, labels), "links"
            )
            if not metrics["n_rows"]:
                break

        final_labels = contractions.pop()
        for prev_labels in reversed(contractions):
            joined = prev_labels.join(
                final_labels.toDF("label", "final"), "label", "left"
            )
            final_labels = joined.select(
                "node", coalesce("final", "label").alias("label")
            )
        return keep_result(final_labels)


def pick_random_node(node_col: str) -> Column:
    """Return an aggregate that selects the node with the smallest hash, independent of row order."""
    return min_by(node_col, xxhash64(node_col))


def _assign_labels(edges: DataFrame) -> DataFrame:
    min_hash_node = when(xxhash64("a") <= xxhash64("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    pointers = materialize_if_large(
        candidates.groupBy("node").agg(pick_random_node("offer").alias("via")),
        "pointers",
    )
    return pointers.join(pointers.toDF("via", "label"), "via").select("node", "label")


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_edges = edges.join(labels.toDF("a", "label_a"), "a").join(
        labels.toDF("b", "label_b"), "b"
    )
    endpoints = [
        least("label_a", "label_b").alias("a"),
        greatest("label_a", "label_b").alias("b"),
    ]
    return (
        labelled_edges.filter(col("label_a") != col("label_b"))
        .select(*endpoints)
        .distinct()
    )
