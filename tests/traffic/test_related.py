import random

import numpy as np
import pytest

from reelmart.learning.related import related_films
from reelmart.learning.traits import to_distinct_features
from reelmart.operators import joins
from reelmart.operators.rows import create_literal_df
from tests.helpers import simulate_large_tables, collect_rows

FILMS = "id long, rating float"
TRAITS = "id long, kind string, value string"


def generate_skewed_films(ids, n_themes, n_actors):
    """Generate ratings with many ties and skewed features: a few frequent, the rest rare."""
    rng = random.Random(5)
    ratings = {film_id: rng.choice([None, 1.0, 2.5, 4.5]) for film_id in ids}
    themes = range(n_themes)
    actors = range(n_themes, n_themes + n_actors)
    return ratings, {
        film_id: rng.sample(themes, rng.randint(1, 5)) + rng.sample(actors, film_id % 3)
        for film_id in ids
    }


def brute_force_top_k(ratings, film_features, k):
    ids = sorted(ratings, key=lambda film_id: (-(ratings[film_id] or 0), film_id))
    feature_matrix = np.zeros(
        (1 + max(map(max, film_features.values())), len(ids)), np.int64
    )
    for column, film_id in enumerate(ids):
        feature_matrix[film_features[film_id], column] = 1
    weights = np.floor(np.log1p(len(ids) / feature_matrix.sum(1).clip(1)) * 1e6)
    top_k = []
    for column, film_id in enumerate(ids):
        scores, counts = weights[film_features[film_id]] @ feature_matrix[
            film_features[film_id]
        ], feature_matrix[film_features[film_id]].sum(0)
        scores[column] = 0
        ranked = enumerate(np.argsort(-scores, kind="stable")[:k], 1)
        top_k += [
            (film_id, rank, ids[idx], scores[idx] / 1e6, counts[idx])
            for rank, idx in ranked
            if scores[idx]
        ]
    return sorted(top_k)


def test_skewed_features_yield_exact_top_k_with_bounded_shuffle_bytes(spark, shuffled):
    ratings, film_features = generate_skewed_films(range(8_000), 14, 1_500)
    films = create_literal_df(spark, list(ratings.items()), FILMS)
    labels = create_literal_df(
        spark,
        [
            (film_id, feature)
            for film_id in film_features
            for feature in film_features[film_id]
        ],
        "id long, name int",
    )
    rows, shuffle_metrics = shuffled(
        lambda: related_films(films, to_distinct_features(label=labels))
    )
    assert sorted(rows) == brute_force_top_k(ratings, film_features, 10)
    assert shuffle_metrics["bytes"] < 1_000 * len(film_features)


@pytest.mark.parametrize(
    ("k", "broadcast_bytes"), [(1, joins.MAX_BROADCAST_BYTES), (25, 0)]
)
def test_tiled_features_ignore_duplicates_nulls_and_unknown_films(
    spark, monkeypatch, k, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    ratings, film_features = generate_skewed_films(
        [*range(-3_000, 3_000, 2), -(2**63), 2**63 - 1], 12, 600
    )
    rows = [
        (film_id, "label", str(feature))
        for film_id in film_features
        for feature in film_features[film_id]
    ]
    orphan_rows = [
        (film_id, "label", str(film_id % 40)) for film_id in range(-301, 301, 2)
    ] + [(None, "label", "0")]
    null_rows = [
        (film_id, kind, value)
        for film_id in (0, 2)
        for kind, value in [("label", None), (None, "0")]
    ]
    features = create_literal_df(
        spark,
        rows + rows[::3] + orphan_rows + null_rows + [(4, "label", "own")] * 300,
        TRAITS,
    )
    with simulate_large_tables(spark, 60):
        actual = collect_rows(
            related_films(
                create_literal_df(spark, list(ratings.items()), FILMS), features, k
            )
        )
    assert sorted(actual) == brute_force_top_k(ratings, film_features, k)


@pytest.mark.parametrize("n_films", [0, 3])
def test_films_without_shared_features_have_no_related_films(spark, n_films):
    films = spark.range(n_films).selectExpr("id", "float(id) AS rating")
    assert collect_rows(related_films(films, to_distinct_features(cast=films))) == []


def test_top_k_matches_brute_force_with_only_rare_features(spark):
    ratings, film_features = generate_skewed_films(range(12), 20, 20)
    features = create_literal_df(
        spark,
        [
            (film_id, "label", str(feature))
            for film_id in film_features
            for feature in film_features[film_id]
        ],
        TRAITS,
    )
    actual = collect_rows(
        related_films(create_literal_df(spark, list(ratings.items()), FILMS), features)
    )
    assert sorted(actual) == brute_force_top_k(ratings, film_features, 10)
