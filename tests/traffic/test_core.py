from reelmart.network.core import find_network_core
from tests.helpers import assert_same_rows


def test_core_degrees_are_not_recomputed_while_pruning_a_chain(spark, shuffled):
    ring_df = spark.range(20_000).selectExpr(
        "(id div 20 + id % 20) % 1000 AS id", "string(id div 20) AS name"
    )
    chain_df = spark.range(16).selectExpr(
        "2000 + (id + 1) div 2", "concat('Link ', id div 2)"
    )
    rows, metrics = shuffled(lambda: find_network_core(ring_df.union(chain_df), 2, 2))
    assert_same_rows(rows, [(str(n), 20, 20) for n in range(1000)])
    assert metrics["records"] < 6 * 20_000
