"""Cluster the mentions of names that fit in one task. Casts are shuffled as one array per member, never as pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, lit, pmod, when, xxhash64

from reelmart.runtime.sizing import partitions_for, rows_per_task

# A colleague array element is far smaller than a row, so a bucket holds this many for each row in a task's budget.
_COOCCURRENCES_PER_ROW = 5
_BUCKETS_PER_TASK = 16


def cluster_colocated_mentions(mentions: DataFrame, n_cooccurrences: int) -> DataFrame:
    """Cluster each name's films by shared colleagues, skipping names flagged as `scattered`.

    Returns each (name_key, id) with its cluster's `size` and `first` film, omitting singleton clusters. Only colleagues
    flagged `is_telling` link films. `n_cooccurrences`, the estimated number of pairs within casts, sizes the tasks.
    """
    casts = mentions.groupBy("id").agg(
        collect_list(when(~col("scattered"), col("name_key"))).alias("names"),
        collect_list(when(col("is_telling"), col("name_key"))).alias("colleagues"),
    )
    n_buckets = (
        n_cooccurrences
        // (_COOCCURRENCES_PER_ROW * rows_per_task(mentions.sparkSession))
        + 1
    )
    n_partitions = max(partitions_for(mentions), n_buckets // _BUCKETS_PER_TASK)
    exploded = casts.select(explode("names").alias("name_key"), "id", "colleagues")
    bucketed = exploded.withColumn(
        "bundle", pmod(xxhash64("name_key"), n_buckets)
    ).repartition(n_partitions, "bundle")
    schema = exploded.select(
        "name_key", "id", lit(0).cast("long").alias("size"), col("id").alias("first")
    ).schema
    return bucketed.groupBy("bundle").applyInArrow(_cluster_bucket, schema.toNullable())


def _cluster_bucket(mentions: pa.Table) -> pa.Table:
    mentions = mentions.sort_by(
        [("name_key", "ascending"), ("id", "ascending")]
    ).combine_chunks()
    row_indices = pc.list_parent_indices(mentions["colleagues"]).to_numpy()
    colleagues = pc.list_flatten(mentions["colleagues"]).to_numpy()
    sort_order = np.argsort(colleagues, kind="stable")
    row_indices = row_indices[sort_order]
    colleagues = colleagues[sort_order]
    names = mentions["name_key"].to_numpy()[row_indices]
    shares_colleague = (
        (colleagues[1:] == colleagues[:-1])
        & (names[1:] == names[:-1])
        & (names[1:] != colleagues[1:])
    )
    labels = _label_connected_components(
        len(mentions),
        row_indices[:-1][shares_colleague],
        row_indices[1:][shares_colleague],
    )
    cluster_sizes = np.bincount(labels)[labels]
    columns = {
        "name_key": mentions["name_key"],
        "id": mentions["id"],
        "size": cluster_sizes,
    }
    return pa.table({**columns, "first": mentions["id"].take(labels)}).filter(
        cluster_sizes > 1
    )


def _label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component, given undirected (src, dst) edges."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        crosses_components = parent[src] != parent[dst]
        src = parent[src[crosses_components]]
        dst = parent[dst[crosses_components]]
    return parent
