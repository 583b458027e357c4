import pytest

from reelmart.network.graph import CastGraph
from reelmart.network.influence import compute_actor_influence


def test_single_film_actors_are_not_shuffled_in_every_iteration(spark, shuffled):
    extras_df = spark.range(10_000).selectExpr(
        "id % 5 AS id", "concat('Extra ', id) AS name"
    )
    graph = CastGraph.from_credits(
        extras_df.union(spark.range(10).selectExpr("id", "'Lead'"))
    )
    rows, metrics = shuffled(lambda: compute_actor_influence(graph))
    assert len(rows) == 10_001 and sum(score for *_, score in rows) == pytest.approx(
        10_001, rel=0.01
    )
    assert metrics["records"] < 7 * 10_000
