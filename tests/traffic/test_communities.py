from collections import Counter

from reelmart.network.communities import detect_collaboration_communities
from reelmart.operators.joins import laid_out
from reelmart.runtime.session import session_settings
from reelmart.runtime.sizing import SHUFFLE_PARTITIONS


def test_names_are_not_shuffled_with_every_edge(spark, shuffled):
    credits_df = spark.range(3_600).selectExpr(
        "id div 120 * 3 + id % 3 AS id", "sha2(string(id div 3), 256) AS name"
    )
    rows, metrics = shuffled(lambda: detect_collaboration_communities(credits_df))
    assert sorted(Counter(community for _, community, _ in rows).values()) == [40] * 30
    assert metrics["bytes"] < 4_000_000


def test_prepartitioned_rows_are_not_reshuffled_when_joined_to_aggregate(
    spark, shuffled
):
    edges_df = spark.range(20_000).selectExpr("id % 100 AS node", "id AS neighbour")
    partition_conf = {SHUFFLE_PARTITIONS: spark.sparkContext.defaultParallelism + 1}
    with session_settings(spark, partition_conf), laid_out(
        edges_df, "node"
    ) as join_edges:
        nodes_df = spark.range(200).selectExpr("id % 100 AS node").distinct()
        join_edges(nodes_df).count()
        rows, metrics = shuffled(lambda: join_edges(nodes_df))
    assert len(rows) == 20_000 and metrics["records"] < 1_000
