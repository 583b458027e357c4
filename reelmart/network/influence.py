"""Actor centrality, computed as PageRank over the actor-film-actor random walk."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from reelmart.network.graph import CastGraph
from reelmart.operators.joins import laid_out, lookup_join
from reelmart.operators.rows import union_all
from reelmart.runtime.scratch import materialize, materialize_measured

DAMPING = 0.85
TOLERANCE = 0.01


def compute_actor_influence(
    graph: CastGraph, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each actor's `name`, `n_films` and PageRank `score`: (1 - damping) + damping * sum of film contributions.

    Each actor's score is split equally among their films, and each film distributes its total equally to its cast.
    Scores average 1, and each has a relative error of at most `tolerance`.

    The iteration state is each film's contribution per cast member (`payout`). An iteration averages and damps these,
    so the remaining error is bounded by `damping / (1 - damping)` times the largest residual. The loop stops when this
    bound is small relative to the smallest contribution. Single-film actors return their whole score to that film, so
    their share is computed per film and they are excluded from the iterative joins.
    """
    if not 0 < damping < 1 or not 0 < tolerance < 1:
        raise ValueError("damping and tolerance must lie between 0 and 1")
    contrib = col("payout")
    residual = col("next") - col("payout")

    def apply_damping(contrib_sum: Column) -> Column:
        return 1 - damping + damping * contrib_sum

    edges = materialize(
        lookup_join(graph.edges, graph.actors.drop("name"), ["actor"]), "edges"
    )
    is_multi_film = col("n_films") > 1
    multi_film = edges.filter(is_multi_film)
    with laid_out(multi_film, "actor") as join_on_actor, laid_out(
        multi_film.drop("n_films"), "film"
    ) as join_on_film:

        def sum_contribs(films: DataFrame) -> DataFrame:
            return (
                join_on_film(films.select("film", contrib))
                .groupBy("actor")
                .agg(F.sum(contrib).alias("income"))
            )

        films = edges.groupBy("film").agg(
            count("*").alias("size"),
            count_if(~is_multi_film).alias("n_once"),
            avg(1 / col("n_films")).alias("payout"),
            lit(0.0).alias("step"),
        )
        films = materialize(films, "payouts")
        for momentum, step_size in _chebyshev_weights(damping):
            share_sum = F.sum(apply_damping(col("income")) / col("n_films")).alias(
                "shares"
            )
            propagated = films.join(
                join_on_actor(sum_contribs(films)).groupBy("film").agg(share_sum),
                "film",
                "left",
            )
            film_total = coalesce("shares", lit(0.0)) + col("n_once") * apply_damping(
                contrib
            )
            films, metrics = materialize_measured(
                propagated.withColumn("next", film_total / col("size")).drop("shares"),
                "payouts",
                error=F.max(F.abs(residual)) * damping / (1 - damping),
                least=F.min("next"),
            )
            if not metrics["n_rows"] or metrics["error"] <= tolerance * (
                metrics["least"] - metrics["error"]
            ):
                break
            step = momentum * col("step") + step_size * residual
            films = films.select(
                "film",
                "size",
                "n_once",
                (contrib + step).alias("payout"),
                step.alias("step"),
            )
        converged = films.select("film", col("next").alias("payout"))
        single_film = lookup_join(
            edges.filter(~is_multi_film), converged, ["film"]
        ).select("actor", contrib.alias("income"))
        totals = materialize(
            union_all([sum_contribs(converged), single_film]), "incomes"
        )
    return graph.actors.join(totals, "actor").select(
        "name", "n_films", apply_damping(col("income")).alias("score")
    )


def _chebyshev_weights(damping: float) -> Iterator[tuple[float, float]]:
    """Yield each iteration's (momentum, step size): the weights of the previous step and the current residual.

    The transition matrix has eigenvalues between 0 and 1, so Chebyshev acceleration applies (Saad, "Iterative Methods
    for Sparse Linear Systems", 12.3). At the default damping, it improves the convergence factor from 0.85 to 0.44.
    """
    centre, radius = 1 - damping / 2, damping / 2
    ratio = radius / centre
    yield 0.0, 1 / centre
    while True:
        prev_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield ratio * prev_ratio, 2 * ratio / radius
