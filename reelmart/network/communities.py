"""Community detection on the actor collaboration graph."""

import itertools
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    element_at,
    isnull,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from reelmart.network.graph import CastGraph, label_groups_by_min_name
from reelmart.operators.joins import laid_out, lookup_join
from reelmart.operators.keys import count_by_key
from reelmart.operators.pairs import find_cooccurring_pairs
from reelmart.operators.rows import union_all
from reelmart.runtime.scratch import materialize, materialize_measured

MIN_SHARED_FILMS = 3
# Stop once an iteration improves modularity by no more than this.
MIN_GAIN = 0.01
# Percentage of nodes that may move per iteration. If all moved, neighbours would swap communities indefinitely.
NODE_MOVE_PERCENT = 80


def detect_collaboration_communities(
    credits: DataFrame, min_films: int = MIN_SHARED_FILMS, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return `name`, `community` and `community_size` for actors sharing at least `min_films` films with another."""
    graph = CastGraph.from_credits(credits, min_films, in_name_order=True)
    pairs = find_cooccurring_pairs(graph.edges, None, "film", "actor", min_films)
    names = graph.actors.select(col("actor").alias("node"), "name")
    communities = detect_louvain_communities(
        pairs.select("member_a", "member_b").toDF("a", "b"), min_gain, names
    )
    return label_groups_by_min_name(
        materialize(communities.join(names, "node"), "members"), "community"
    )


def detect_louvain_communities(
    edges: DataFrame, min_gain: float = MIN_GAIN, names: DataFrame | None = None
) -> DataFrame:
    """Assign each `node` a `community` by greedily optimizing modularity over distinct undirected (a, b) edges.

    This is the local moving phase of the Louvain method (Blondel et al., 2008) with synchronous updates: each node
    joins the neighbouring community with the highest modularity gain. Unlike plain label propagation, this penalizes
    community size, so a few hubs cannot collapse the network into one community. Labels only propagate along edges.

    Pseudorandom choices hash the node id, or the node's name if `names` provides (node, name) rows.
    """
    edges, metrics = materialize_measured(edges, "links")
    arcs = edges.select(stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"))
    n_arcs = 2 * metrics["n_rows"]
    if not n_arcs:
        return arcs.toDF("node", "community")

    degrees = count_by_key(arcs, ["node"], "degree")
    named_nodes = (
        degrees.withColumn("name", col("node"))
        if names is None
        else degrees.join(names, "node")
    )
    nodes = materialize(named_nodes, "nodes")
    arcs = materialize(lookup_join(arcs, nodes.drop("name"), ["node"]), "arcs")
    with laid_out(arcs, "neighbour") as join_on_neighbour:
        # Nodes with the same initial community (`home`) mostly stay together. Co-locating their arcs lets one task
        # pre-aggregate their edge counts per node before the shuffle. No `home` has more than sqrt(n_arcs) + 1 nodes.
        member_index = row_number().over(
            Window.partitionBy("community").orderBy("node")
        )
        initial_state = _initialize_communities(nodes, join_on_neighbour, n_arcs).join(
            nodes, "node"
        )
        state = materialize(
            initial_state.withColumns({"home": col("community"), "seat": member_index}),
            "seeds",
        )
        indexed_arcs = join_on_neighbour(
            state.select(col("node").alias("neighbour"), "home", "seat")
        )
        arcs = materialize(indexed_arcs.drop("neighbour"), "arcs")

    with laid_out(arcs, "home") as join_on_home:
        nodes, best_state, best_modularity = state.drop("community"), state, -1.0
        for iteration in itertools.count():
            best_moves, metrics = materialize_measured(
                _find_best_moves(state, join_on_home, n_arcs),
                "moves",
                modularity=F.sum("modularity"),
            )
            gain = metrics["modularity"] - best_modularity
            if gain > 0:
                best_state, best_modularity = state, metrics["modularity"]
            if gain <= min_gain:
                return best_state.select("node", "community")
            can_move = (
                pmod(xxhash64(lit(iteration), "name"), lit(100)) < NODE_MOVE_PERCENT
            )
            community = when(can_move, col("choice")).otherwise(col("community"))
            joined = nodes.join(best_moves.drop("degree"), "node")
            state = materialize(
                joined.select(
                    "node", "degree", "home", "seat", community.alias("community")
                ),
                "state",
            )


def _initialize_communities(
    nodes: DataFrame, join_on_neighbour: Callable[[DataFrame], DataFrame], n_arcs: int
) -> DataFrame:
    """Label each node with the first node of its neighbourhood in hash order, which close neighbours tend to share.

    Hubs are ranked last, since their neighbours have little in common.
    """
    rank = struct(
        (col("degree") > math.sqrt(n_arcs)).alias("is_hub"),
        xxhash64("name").alias("draw"),
        "node",
    )
    ranked = nodes.withColumn("rank", rank)
    neighbour_ranks = join_on_neighbour(
        ranked.select(col("node").alias("neighbour"), "rank")
    )
    ranks_by_node = union_all([ranked, neighbour_ranks]).groupBy("node")
    return ranks_by_node.agg(F.min("rank")["node"].alias("community"))


def _find_best_moves(
    state: DataFrame, join_on_home: Callable[[DataFrame], DataFrame], n_arcs: int
) -> DataFrame:
    """Return each node's current `community`, best candidate (`choice`) and contribution to current `modularity`."""
    volumes = state.groupBy("community").agg(F.sum("degree").alias("volume"))
    current = lookup_join(state, volumes, ["community"]).withColumnRenamed(
        "community", "option"
    )
    blocks = current.groupBy("home").agg(
        sort_array(collect_list(struct("seat", "option", "volume"))).alias("all")
    )
    neighbour = element_at("all", col("seat"))
    adjacent = join_on_home(blocks).select(
        "node", "degree", *[neighbour[c].alias(c) for c in ("option", "volume")]
    )
    candidates = (
        union_all([adjacent.withColumn("is_tie", lit(True)), current])
        .groupBy("node", "degree", "option", "volume")
        .agg(
            count("is_tie").alias("n_ties"),
            bool_or(isnull("is_tie")).alias("is_present"),
        )
    )
    is_current = col("is_present")
    degree = col("degree")
    volume_without_node = col("volume") - when(is_current, degree).otherwise(0)
    loss = degree * (volume_without_node / n_arcs) - col("n_ties")
    contribution = (col("n_ties") - degree * (col("volume") / n_arcs)) / n_arcs
    return candidates.groupBy("node", "degree").agg(
        F.max(when(is_current, col("option"))).alias("community"),
        min_by("option", struct(loss, ~is_current, "option")).alias("choice"),
        F.sum(when(is_current, contribution)).alias("modularity"),
    )
