"""Compare the network jobs with plain Python reference implementations.

The test graph has a hub, a very large cast, a chain, disconnected components and edge-case rows.
"""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from reelmart.analytics.sql import COSTAR_PAIRS
from reelmart.network import jobs
from reelmart.network.communities import detect_louvain_communities
from reelmart.operators.components import connected_components
from reelmart.operators.rows import create_literal_df
from tests.helpers import assert_same_rows, film, collect_rows, run_sql, write_catalogue


def make_casts():
    rng = random.Random(3)
    casts = [
        {f"Actor {rng.randrange(60)}" for _ in range(rng.randint(3, 10))}
        for _ in range(70)
    ]
    for cast in casts[::2]:
        cast.add("Hub")
    casts.append({"Actor 1", *[f"Extra {n}" for n in range(80)]})
    casts += [
        {"Extra 0", "Link 0"},
        {"Link 0", "Link 1"},
        {"Ａ", "\U0001f3ac"},
        {"Loner"},
    ]
    return dict(enumerate(casts))


CASTS = make_casts()
FILMS_BY_ACTOR = {
    name: {film_id for film_id, cast in CASTS.items() if name in cast}
    for name in sorted(set().union(*CASTS.values()))
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    credits = [
        (film_id, name) for film_id, cast in CASTS.items() for name in sorted(cast)
    ]
    invalid_credits = [
        (film_id, name)
        for film_id in (None, 500, 501, 502)
        for name in ("Hub", "Loner")
    ] + [(0, ""), (74, ""), (0, None)]
    movies = [*map(film, CASTS), film(None), film(500), film(500), film(501, year=None)]
    return write_catalogue(
        tmp_path_factory.mktemp("network"),
        movies=movies,
        actors=credits + credits[:50] + invalid_credits,
    )


def distances_from(source):
    distances, queue = {source: 0}, [source]
    for name in queue:
        for costar in (
            set().union(*[CASTS[film_id] for film_id in FILMS_BY_ACTOR[name]])
            - distances.keys()
        ):
            distances[costar] = distances[name] + 1
            queue.append(costar)
    return distances


def modularity(edges, community_by_node):
    volumes = Counter(community_by_node[node] for edge in edges for node in edge)
    n_internal_edges = sum(
        community_by_node[a] == community_by_node[b] for a, b in edges
    )
    return n_internal_edges / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def test_cast_components_match_bfs(spark, large, data):
    components = {name: distances_from(name) for name in FILMS_BY_ACTOR}
    assert_same_rows(
        jobs.cast_components(spark, data),
        [(name, min(nodes), len(nodes)) for name, nodes in components.items()],
    )


def test_each_long_chain_forms_one_component(spark):
    labels = collect_rows(
        connected_components(
            spark.range(1000).selectExpr("id AS a", "id + 1 AS b").filter("a != 299")
        )
    )
    assert sorted(Counter(label for _, label in labels).values()) == [300, 701]


def test_degrees_of_separation_match_bfs(spark, large, data):
    distances = distances_from("Hub")

    def find_connecting_film(name):
        candidates = [
            film_id
            for film_id in FILMS_BY_ACTOR[name]
            if name in distances
            and any(distances[costar] < distances[name] for costar in CASTS[film_id])
        ]
        return min(candidates, default=None)

    assert_same_rows(
        jobs.degrees_of_separation(spark, data),
        [
            (name, distances.get(name), find_connecting_film(name))
            for name in FILMS_BY_ACTOR
        ],
    )


def test_k_core_matches_iterative_pruning(spark, large, data):
    core, previous_core = {
        (film_id, name) for film_id, cast in CASTS.items() for name in cast
    }, None
    while core != previous_core:
        previous_core, cast_sizes, film_counts = (
            core,
            Counter(film_id for film_id, _ in core),
            Counter(name for _, name in core),
        )
        core = {
            (film_id, name)
            for film_id, name in core
            if cast_sizes[film_id] >= 5 and film_counts[name] >= 5
        }
    assert (
        0 < len(film_counts) < sum(len(films) >= 5 for films in FILMS_BY_ACTOR.values())
    )
    assert_same_rows(
        jobs.cast_network_core(spark, data),
        [(name, n, len(FILMS_BY_ACTOR[name])) for name, n in film_counts.items()],
    )


def test_actor_influence_is_within_one_percent_of_exact_pagerank(spark, large, data):
    incidence = np.array(
        [[film_id in films for film_id in CASTS] for films in FILMS_BY_ACTOR.values()],
        dtype=float,
    )
    transition = (incidence / incidence.sum(axis=0)) @ (
        incidence.T / incidence.sum(axis=1)
    )
    exact_scores = np.linalg.solve(
        np.eye(len(FILMS_BY_ACTOR)) - 0.85 * transition,
        np.full(len(FILMS_BY_ACTOR), 0.15),
    )
    actual = jobs.actor_influence(spark, data).collect()
    assert {row.name: row.n_films for row in actual} == {
        name: len(films) for name, films in FILMS_BY_ACTOR.items()
    }
    assert {row.name: row.score for row in actual} == pytest.approx(
        dict(zip(FILMS_BY_ACTOR, exact_scores)), rel=0.01
    )


def test_louvain_separates_cliques_connected_by_hub(spark, large):
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (n, 99) for n in range(42)
    ]
    members = defaultdict(list)
    for node, community in sorted(
        collect_rows(
            detect_louvain_communities(create_literal_df(spark, edges, "a int, b int"))
        )
    ):
        if node != 99:
            members[community].append(node)
    assert sorted(members.values()) == [list(clique) for clique in cliques]


def test_collaboration_communities_have_high_modularity(spark, medium_data):
    edges = [row[:2] for row in collect_rows(run_sql(medium_data, COSTAR_PAIRS))]
    actual = collect_rows(jobs.collaboration_communities(spark, medium_data))
    members = defaultdict(list)
    for name, community, _ in actual:
        members[community].append(name)
    assert sorted(name for name, *_ in actual) == sorted(
        {name for edge in edges for name in edge}
    )
    assert all(
        (community, size) == (min(members[community]), len(members[community]))
        for _, community, size in actual
    )
    assert modularity(edges, {name: community for name, community, _ in actual}) > 0.7
