"""Cluster near-duplicate documents using MinHash LSH buckets and star-graph candidate edges.

Identical shingle sets are deduplicated into one node. Each bucket member is compared only with the bucket's hub, so
the number of comparisons is linear in the bucket size, even for very large clusters of near-duplicates.

Star edges alone would miss two members that are similar to each other but not to the hub. In buckets that still span
several components, an exact overlap bound first prunes members that cannot have such an edge, such as those that only
share a boilerplate line. The remaining unmatched members are compared with the other bucket members in tiles of
bounded size. This is the only non-linear step: its cost is unmatched members times bucket members, which matters for a
large cluster whose similarity is right at the threshold.
"""

from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    when,
)

from reelmart.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    exclude_documents,
    working_space,
)
from reelmart.llm.expressions import meets_min_ratio, let, index_range
from reelmart.llm.minhash import (
    SET_COLUMN,
    SKETCH_COLUMNS,
    link_unmatched_rows,
    shingle_texts,
    sketch_texts,
)
from reelmart.operators.components import connected_components
from reelmart.operators.joins import lookup_join
from reelmart.operators.keys import first_per_key, count_by_key
from reelmart.runtime.scratch import materialize, materialize_measured

# A tile is a pair of blocks, each with about this many shingles. Small sets get a minimum weight to cap sets per block.
_BLOCK_SHINGLES = 250_000
_BLOCK_SETS = 1_000


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    n_bands: int = 40,
    band_rows: int = 4,
) -> DataFrame:
    """Return one row per document with `n_shingles`, `component_id` (its component's smallest id) and a `kept` flag.

    Two documents share an edge if their sets of `shingle_words`-word shingles, with A to Z lowercased, have a Jaccard
    similarity of at least `threshold`. Clusters are the connected components. Every edge is verified on the full sets.
    A pair with similarity `s` is missed only if it shares no bucket, with probability about
    `(1 - s^band_rows)^n_bands`: by default 3 in 10 million at the threshold. Lower thresholds need more or shorter
    bands.

    A text shorter than one shingle is treated as a single shingle. Rows with a null text, no words or a null id have no
    edges and are kept. Duplicate input rows each produce an output row, empty input produces empty output, and no other
    columns are read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with working_space(docs) as persist_result:
        texts = select_keyed_texts(docs)
        sketch_fn = partial(
            sketch_texts,
            shingle_words=shingle_words,
            n_bands=n_bands,
            band_rows=band_rows,
        )
        eligible_digest = when(
            isnotnull("doc_id") & (col("n_shingles") > 0), col("digest")
        )
        sketches = texts.mapInArrow(
            sketch_fn, f"doc_id long, variant long, {SKETCH_COLUMNS}"
        )
        sketches = materialize(
            sketches.withColumn("digest", eligible_digest), "sketches"
        )
        unique_sketches = first_per_key(
            sketches.filter(isnotnull("digest")), ["digest"], DOC_KEY_COLUMNS
        )
        nodes = materialize(
            unique_sketches.withColumn("node", monotonically_increasing_id()), "nodes"
        )

        members, candidates = _find_bucket_collisions(nodes)
        candidate_texts = (
            texts.dropDuplicates(DOC_KEY_COLUMNS)
            .join(candidates, DOC_KEY_COLUMNS)
            .select("node", "text")
        )
        sets = candidate_texts.mapInArrow(
            partial(shingle_texts, shingle_words=shingle_words),
            f"node long, {SET_COLUMN}",
        )
        sets, min_jaccard = (
            _materialize_for_shuffle_join(sets, "sets"),
            Fraction(str(threshold)).limit_denominator(),
        )
        hubs = materialize(_select_bucket_hubs(members, candidates), "hubs")
        star_edges = members.join(hubs, "bucket").filter("node != hub")
        labelled = _merge_components(
            candidates,
            _verify_edges(
                materialize(star_edges.select("node", "hub").distinct()),
                sets,
                min_jaccard,
            ),
        )
        unresolved = _prune_by_overlap_bound(
            _find_mixed_bucket_members(star_edges, labelled), sets, min_jaccard
        )
        labelled = _merge_components(
            labelled, _straggler_links(unresolved, sets, min_jaccard)
        )

        canonical_ids = materialize(
            labelled.groupBy("label").agg(F.min("doc_id").alias("leader")), "leaders"
        )
        assigned = nodes.join(
            labelled.join(canonical_ids, "label").select("node", "leader"),
            "node",
            "left",
        )
        assigned = sketches.join(
            assigned.select("digest", coalesce("leader", "doc_id").alias("leader")),
            "digest",
            "left",
        )
        components = assigned.select(
            *DOC_KEY_COLUMNS,
            "n_shingles",
            coalesce("leader", "doc_id").alias("component_id"),
        )
        return persist_result(
            components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the documents kept by `near_duplicate_classes`, with columns unchanged and repeated rows deduplicated."""
    components = near_duplicate_classes(docs, **settings)
    retained_docs = exclude_documents(docs, components.filter(~col("kept")))
    duplicate_keys = count_by_key(components.filter("kept"), DOC_KEY_COLUMNS).filter(
        col("n_rows") > 1
    )
    return (
        retained_docs.dropDuplicates(["doc_id", "text"])
        if duplicate_keys.count()
        else retained_docs
    )


def _find_bucket_collisions(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the (bucket, node) rows of multi-node buckets, and those nodes, each labelled as its own component.

    `centrality` is the total size of a node's shared buckets. It is highest for the original text that a cluster of
    near-duplicates derives from.
    """
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = _materialize_for_shuffle_join(
        count_by_key(node_buckets, ["bucket"]).filter(col("n_rows") > 1), "buckets"
    )
    members = materialize(node_buckets.join(shared_buckets, "bucket"), "members")
    centralities = members.groupBy("node").agg(F.sum("n_rows").alias("centrality"))
    candidates = (
        nodes.drop("bands").join(centralities, "node").withColumn("label", col("node"))
    )
    return members.select("bucket", "node"), materialize(candidates, "candidates")


def _materialize_for_shuffle_join(df: DataFrame, label: str) -> DataFrame:
    """Materialize a table with a sort-merge join hint. It grows with the corpus, so it should never be broadcast."""
    return materialize(df, label).hint("merge")


def _select_bucket_hubs(members: DataFrame, candidates: DataFrame) -> DataFrame:
    with_centrality = members.join(candidates.select("node", "centrality"), "node")
    return with_centrality.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("hub")
    )


def _verify_edges(edges: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the edges whose exact Jaccard similarity meets the threshold.

    Hub shingles are joined first, while the rows are narrow. The wide rows are then shuffled by member to avoid skew.
    """
    pairs = lookup_join(edges, sets.toDF("hub", "hub_shingles"), ["hub"]).join(
        sets, "node"
    )
    total_size = F.size("shingles") + F.size("hub_shingles")
    n_shared = F.size(array_intersect("shingles", "hub_shingles"))
    return pairs.filter(
        let(
            n_shared,
            lambda overlap: meets_min_ratio(overlap, threshold, total_size - overlap),
        )
    ).select("node", "hub")


def _merge_components(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel the candidates so that components connected by `edges` (pairs of labels) share one `label`."""
    edges, metrics = materialize_measured(edges.toDF("a", "b"), "links")
    if not metrics["n_rows"]:
        return candidates
    merged = candidates.join(
        connected_components(edges).toDF("label", "merged"), "label", "left"
    )
    return materialize(
        merged.withColumn("label", coalesce("merged", "label")).drop("merged"),
        "candidates",
    )


def _find_mixed_bucket_members(
    star_edges: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the members of multi-component buckets, each with the `smallest` shingle set size in its buckets.

    Buckets with the same largest component form one `group`, so a pair is compared once rather than once per band.
    """
    members = materialize(
        star_edges.drop("hub").join(
            candidates.select("node", "label", "n_shingles"), "node"
        ),
        "members",
    )
    components = members.groupBy("bucket", "label").agg(
        count("*").alias("n"), F.min("n_shingles").alias("smallest")
    )
    buckets = components.groupBy("bucket").agg(
        count("*").alias("n_classes"),
        F.max(struct("n", "label"))["label"].alias("group"),
        F.min("smallest").alias("smallest"),
    )
    mixed = members.join(
        materialize(buckets.filter(col("n_classes") > 1), "buckets"), "bucket"
    )
    return materialize(
        mixed.groupBy("group", "node", "label", "n_shingles").agg(
            F.min("smallest").alias("smallest")
        )
    )


def _prune_by_overlap_bound(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members that share too few shingles with other components to reach the similarity threshold."""
    node_shingles = members.select("node", "label").distinct().join(sets, "node")
    node_shingles = node_shingles.select(
        "node", "label", explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("crosses")
    )
    shared_shingles = _materialize_for_shuffle_join(
        shingle_flags.filter("crosses").select("shingle"), "shingles"
    )
    max_overlap = col("reach")
    size = col("n_shingles")
    with_overlap = members.join(
        count_by_key(node_shingles.join(shared_shingles, "shingle"), ["node"], "reach"),
        "node",
    )
    return materialize(
        with_overlap.filter(
            meets_min_ratio(
                max_overlap,
                threshold,
                greatest(size, size + col("smallest") - max_overlap),
            )
        )
    )


def _straggler_links(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges by comparing each block of unmatched members with every other block in its group.

    Unmatched members are those outside the largest component, whose own blocks are never compared with each other.
    """
    is_unmatched = col("label") != col("group")
    weight = greatest("n_shingles", lit(_BLOCK_SHINGLES // _BLOCK_SETS))
    block_counts = [
        ceil(F.sum(when(condition, weight)) / _BLOCK_SHINGLES).cast("int")
        for condition in (is_unmatched, ~is_unmatched)
    ]
    groups = members.groupBy("group").agg(
        block_counts[0].alias("n_outer"),
        coalesce(block_counts[1], lit(1)).alias("n_inner"),
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    node_hash = F.hash("node")
    block_id = when(is_unmatched, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    other_block_ids = array_remove(
        index_range(when(is_unmatched, n_outer + n_inner).otherwise(n_outer)), block_id
    )
    tiles = explode(
        transform(other_block_ids, lambda other: sort_array(array(block_id, other)))
    ).alias("tile")

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return link_unmatched_rows(tile, threshold)

    member_sets = members.join(
        materialize(groups.filter(n_outer > 0), "groups"), "group"
    ).join(sets, "node")
    tiled = member_sets.select(
        "group", "label", is_unmatched.alias("is_straggler"), "shingles", tiles
    )
    return tiled.groupBy("group", "tile").applyInArrow(
        find_tile_edges, "a long, b long"
    )
