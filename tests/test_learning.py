import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from reelmart.learning import jobs
from reelmart.learning.identities import build_colleague_edges, meetings, resolve_people
from reelmart.learning.related import build_film_features, related_films
from reelmart.learning.segments import segment_films
from reelmart.learning.traits import to_distinct_features
from reelmart.models.catalogue import Catalogue
from reelmart.models.sql import CLEAN_FILMS, CREDITS, FILM_GENRES
from reelmart.operators.rows import create_literal_df
from tests.helpers import assert_same_rows, film, collect_rows, run_sql, write_catalogue
from tests.odd_rows import generate_edge_case_tables

FILM_THEME_GROUPS_SQL = (
    "SELECT DISTINCT id, theme_group FROM themes JOIN theme_groups USING (theme)"
)


@pytest.mark.parametrize(
    ("job", "column", "low", "high", "model"),
    [
        (jobs.predict_film_rating, "rating", 0.5, 5, "film_rating"),
        (jobs.impute_runtime, "minute", 1, 300, "film_runtime"),
    ],
    ids=["rating", "runtime"],
)
def test_predictions_beat_mean_baseline_on_holdout(
    spark, medium_data, job, column, low, high, model
):
    labels = dict(
        collect_rows(run_sql(medium_data, f"SELECT id, {column} FROM ({CLEAN_FILMS})"))
    )
    predictions = collect_rows(job(spark, medium_data))
    assert_same_rows(
        [row[:2] for row in predictions],
        [
            (film_id, label)
            for film_id, label in labels.items()
            if film_id % 5 == 0 or label is None
        ],
    )
    assert all(low <= prediction <= high for *_, prediction in predictions)

    valid_labels = {
        film_id: label
        for film_id, label in labels.items()
        if label is not None and low <= label <= high
    }
    train_mean = np.mean(
        [label for film_id, label in valid_labels.items() if film_id % 5]
    )
    errors = np.array(
        [
            (label - prediction, label - train_mean)
            for film_id, label, prediction in predictions
            if film_id in valid_labels
        ]
    )
    rmse, baseline_rmse = np.sqrt((errors**2).mean(axis=0))
    assert rmse < 0.85 * baseline_rmse
    assert tuple(spark.table(f"audit.{model}_holdout").first()) == pytest.approx(
        (len(errors), rmse, baseline_rmse)
    )


def test_theme_group_hit_rate_exceeds_threshold_on_holdout(spark, medium_data):
    labels = set(collect_rows(run_sql(medium_data, FILM_THEME_GROUPS_SQL)))
    labelled_ids = {film_id for film_id, _ in labels}
    film_ids = [
        film_id
        for (film_id,) in collect_rows(
            run_sql(medium_data, f"SELECT id FROM ({CLEAN_FILMS})")
        )
    ]
    predictions = collect_rows(jobs.predict_theme_group(spark, medium_data))
    expected = [
        (film_id, film_id in labelled_ids)
        for film_id in film_ids
        if film_id % 5 == 0 or film_id not in labelled_ids
    ]
    assert_same_rows([row[:2] for row in predictions], expected)
    assert {group for *_, group in predictions} <= {group for _, group in labels}
    hit_rate = np.mean(
        [
            (film_id, group) in labels
            for film_id, has_label, group in predictions
            if has_label
        ]
    )
    assert hit_rate > 0.6
    assert spark.table("audit.theme_group_holdout").first().hit_rate == pytest.approx(
        hit_rate
    )


@pytest.mark.parametrize(
    ("job", "table", "position", "value"),
    [
        (jobs.predict_film_rating, "movies", 6, 0.5),
        (jobs.impute_runtime, "movies", 5, 300),
        (jobs.predict_theme_group, "themes", 1, "pranks"),
    ],
    ids=["rating", "runtime", "theme"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_data, tmp_path, job, table, position, value
):
    def replace_holdout_label(row):
        return (
            (*row[:position], value, *row[position + 1 :])
            if row[0] is not None and row[0] % 5 == 0
            else row
        )

    tables = generate_edge_case_tables()
    modified_data_dir = write_catalogue(
        tmp_path, **tables | {table: map(replace_holdout_label, tables[table])}
    )
    before, after = (
        {
            film_id: prediction
            for film_id, _, prediction in collect_rows(job(spark, data_dir))
        }
        for data_dir in (odd_data, modified_data_dir)
    )
    assert None not in before.values() and after == pytest.approx(before)


def test_predictions_fall_back_to_defaults_without_training_data(spark, catalogue):
    data_dir = catalogue(
        movies=[film(1, description=None)],
        theme_groups=[("grief", "Drama"), ("pranks", "Comedy")],
    )
    assert_same_rows(jobs.predict_film_rating(spark, data_dir), [(1, None, 2.75)])
    assert_same_rows(jobs.predict_theme_group(spark, data_dir), [(1, False, "Comedy")])


def test_clustering_explained_variance_exceeds_threshold(spark, medium_data):
    sql = f"""
        SELECT id, list(trait) FROM ({CLEAN_FILMS})
        JOIN (SELECT id, 'genre ' || genre AS trait FROM ({FILM_GENRES})
              UNION SELECT id, 'theme_group ' || theme_group FROM ({FILM_THEME_GROUPS_SQL})) USING (id)
        GROUP BY id
    """
    film_features = {
        film_id: frozenset(features)
        for film_id, features in collect_rows(run_sql(medium_data, sql))
    }
    assignments = collect_rows(jobs.cluster_films(spark, medium_data))
    assert_same_rows(
        [row[:2] for row in assignments],
        [(film_id, len(features)) for film_id, features in film_features.items()],
    )
    assert len(
        {(film_features[film_id], segment) for film_id, _, segment in assignments}
    ) == len(set(film_features.values()))

    segment_vectors = defaultdict(list)
    for film_id, _, segment in assignments:
        segment_vectors[segment].append(film_features[film_id])

    def compute_centroid(vectors):
        return {
            feature: n / len(vectors)
            for feature, n in Counter(
                feature for vector in vectors for feature in vector
            ).items()
        }

    def sum_squared_errors(vectors):
        return sum(
            len(vectors) * mean * (1 - mean)
            for mean in compute_centroid(vectors).values()
        )

    assert set(segment_vectors) <= set(range(18))
    assert sum(
        map(sum_squared_errors, segment_vectors.values())
    ) < 0.65 * sum_squared_errors(list(film_features.values()))
    centroids_df = spark.table("models.segment_means").selectExpr(
        "segment", "n_films", "kind || ' ' || value", "share"
    )
    assert_same_rows(
        centroids_df,
        [
            (segment_id, len(vectors), *item)
            for segment_id, vectors in segment_vectors.items()
            for item in compute_centroid(vectors).items()
        ],
    )


def test_feature_indices_do_not_collide(spark):
    """The last two films differ only in two features whose ranks are a power of two apart."""
    all_features_df = spark.range(5_000).selectExpr(
        "0L AS id", "'genre' AS kind", "format_string('%04d', id) AS value"
    )
    unique_features_df = create_literal_df(
        spark,
        [(1, "genre", "0000"), (2, "genre", "4096")],
        "id long, kind string, value string",
    )
    segments_df = segment_films(
        all_features_df.filter("value NOT IN ('0000', '4096')").union(
            unique_features_df
        ),
        k=3,
    )
    assert len({row.segment for row in segments_df.collect()}) == 3


def test_related_films_returns_true_top_k_with_exact_scores(spark, medium_data):
    film_catalogue = Catalogue(spark, medium_data)
    films_df = film_catalogue.films("rating")
    features_df = build_film_features(film_catalogue)
    index_by_id = {row.id: i for i, row in enumerate(films_df.collect())}
    inverted_index = defaultdict(list)
    for kind, film_id, value in collect_rows(features_df):
        inverted_index[kind, value] += (
            [index_by_id[film_id]] if film_id in index_by_id else []
        )
    scores = np.zeros((len(index_by_id), len(index_by_id)))
    for film_indices in filter(None, inverted_index.values()):
        scores[np.ix_(film_indices, film_indices)] += math.floor(
            math.log1p(len(index_by_id) / len(film_indices)) * 1e6
        )
    np.fill_diagonal(scores, 0)
    top_scores = -np.sort(-scores)[:, :10]

    actual = [
        (index_by_id[a], index_by_id[b], score)
        for a, _, b, score, _ in collect_rows(related_films(films_df, features_df))
    ]
    assert all(score == scores[a, b] / 1e6 for a, b, score in actual) and len(
        actual
    ) == np.count_nonzero(top_scores)
    assert all(scores[a, b] >= top_scores[a, -1] for a, b, _ in actual)


def test_related_films_matches_brute_force_with_frequent_features_ties_and_large_casts(
    spark, large
):
    rng = random.Random(3)
    film_features = {
        film_id: {*rng.sample(range(14), rng.randint(1, 5)), rng.randrange(20, 220)}
        for film_id in range(300)
    }
    film_features |= (
        {film_id: {0} for film_id in range(300, 360)}
        | {film_id: set(range(100, 1_300)) for film_id in (360, 361)}
        | {362: {-1}}
    )
    ratings = {
        film_id: rng.choice([None, math.nan, 1.0, 4.5]) for film_id in film_features
    }
    feature_counts = Counter(
        feature for features in film_features.values() for feature in features
    )
    idf_weights = {
        feature: math.floor(math.log1p(len(film_features) / n) * 1e6)
        for feature, n in feature_counts.items()
    }
    expected = []
    for a in film_features:
        shared_features = {
            b: film_features[a] & film_features[b]
            for b in film_features
            if b != a and film_features[a] & film_features[b]
        }
        scores = {
            b: sum(map(idf_weights.get, features))
            for b, features in shared_features.items()
        }
        ranked_ids = sorted(
            shared_features,
            key=lambda b: (-scores[b], -np.nan_to_num(ratings[b] or 0), b),
        )
        expected += [
            (a, rank, b, scores[b] / 1e6, len(shared_features[b]))
            for rank, b in enumerate(ranked_ids[:10], 1)
        ]
    films_df = create_literal_df(spark, list(ratings.items()), "id long, rating float")
    cast_df = create_literal_df(
        spark,
        [
            (film_id, feature)
            for film_id in film_features
            for feature in film_features[film_id]
        ],
        "id long, name int",
    )
    assert_same_rows(
        related_films(films_df, to_distinct_features(cast=cast_df)), expected
    )


@pytest.mark.parametrize("films_per_actor", [30, 31, 3_000])
def test_film_with_same_cast_ranks_first_regardless_of_actor_frequency(
    spark, films_per_actor
):
    other_films_df = spark.range(2, 2 + 10 * (films_per_actor - 2))
    cast_df = other_films_df.selectExpr("id", "id % 10").union(
        spark.range(20).selectExpr("id % 2", "id div 2")
    )
    features_df = to_distinct_features(
        cast=cast_df, genre=spark.range(0, 100, 2).selectExpr("id", "id % 3")
    )
    related_df = related_films(
        other_films_df.union(spark.range(2)).selectExpr(
            "id", "float(id % 5) AS rating"
        ),
        features_df,
    )
    top_ranked_df = related_df.filter("id < 2 AND place = 1").select(
        "id", "related_id", "n_shared_traits"
    )
    assert_same_rows(top_ranked_df, [(0, 1, 10), (1, 0, 10)])


def test_films_with_the_same_cast_are_recommended_for_each_other(spark, medium_data):
    sql = f"""
        SELECT list(id) FROM (SELECT id, list(name ORDER BY name) AS names FROM ({CREDITS}) GROUP BY id)
        WHERE len(names) >= 5 GROUP BY names HAVING count(*) = 2
    """
    same_cast_pairs = [pair for (pair,) in collect_rows(run_sql(medium_data, sql))]
    recommendations = jobs.recommend_related_films(spark, medium_data).collect()
    recommended_pairs = {(row.id, row.related_id) for row in recommendations}
    assert same_cast_pairs and all(
        {(a, b), (b, a)} <= recommended_pairs for a, b in same_cast_pairs
    )
    assert all(a != b for a, b in recommended_pairs) and len(recommended_pairs) == len(
        recommendations
    )
    assert 9.9 < len(recommended_pairs) / len({a for a, _ in recommended_pairs}) <= 10


def test_related_films_beat_random_baseline_on_held_out_studio_feature(
    spark, medium_data
):
    film_catalogue = Catalogue(spark, medium_data)
    related_df = related_films(
        film_catalogue.films("rating"),
        build_film_features(film_catalogue).filter("kind != 'studio'"),
    )
    studio_lists = run_sql(
        medium_data, "SELECT id, list(studio) FROM studios GROUP BY id"
    )
    studios = {film_id: set(names) for film_id, names in collect_rows(studio_lists)}
    film_ids, related_ids = zip(
        *[
            (a, b)
            for a, _, b, *_ in sorted(collect_rows(related_df))
            if a in studios and b in studios
        ]
    )

    def compute_match_rate(candidate_ids):
        return np.mean(
            [bool(studios[a] & studios[b]) for a, b in zip(film_ids, candidate_ids)]
        )

    assert compute_match_rate(related_ids) > 2 * compute_match_rate(
        random.Random(1).sample(related_ids, len(related_ids))
    )


def test_cooccurrence_row_count_is_linear_for_two_films_sharing_a_large_cast(spark):
    mentions_df = spark.range(40_000).selectExpr(
        "id % 2 id", "id div 2 name_key", "id mention", "true is_telling"
    )
    assert [df.count() for df in meetings(mentions_df)] == [0, 40_000]


def test_edges_connect_exactly_the_mentions_that_share_a_colleague(spark, large):
    rng = random.Random(4)
    casts = [
        {
            *rng.sample(range(40), rng.choice([1, 2, 2, 3, 6, 12])),
            *rng.sample([0, 1, 2], 1),
        }
        for _ in range(45)
    ]
    rows = [
        (film_id, name, film_id * 100 + name, name % 4 != 1)
        for film_id, cast in enumerate(casts)
        for name in cast
    ]
    expected = [
        (film_a * 100 + name, film_b * 100 + name)
        for film_a, film_b in combinations(range(len(casts)), 2)
        for name in casts[film_a] & casts[film_b]
        if any(
            colleague % 4 != 1 for colleague in casts[film_a] & casts[film_b] - {name}
        )
    ]

    def find_connected_components(edges):
        component_by_mention = {}
        for edge in edges:
            merged = frozenset().union(
                *[component_by_mention.get(mention, {mention}) for mention in edge]
            )
            component_by_mention |= dict.fromkeys(merged, merged)
        return set(component_by_mention.values())

    mentions_df = create_literal_df(
        spark, rows, "id long, name_key long, mention long, is_telling boolean"
    )
    assert find_connected_components(
        collect_rows(build_colleague_edges(mentions_df))
    ) == find_connected_components(expected)


def test_entity_resolution_merges_name_variants_and_splits_people_with_same_name(
    spark, large, catalogue
):
    years = {
        1: 1930,
        2: 1935,
        3: 1990,
        4: 2001,
        5: 2002,
        6: 1960,
        7: None,
        11: 2001,
        12: 2002,
        13: 2009,
        14: 2010,
    }
    films_by_name = {
        "Zoé Ash": [1, 2, 3],
        "ZOÉ  ASH": [4, 7],
        "Comeback": [6, 3],
        "Old Friend": [6, 3],
        "Ever Present": [1, 3],
        "Two At Once": [4, 5, 7, 11, 12, 13, 14],
        "North Troupe": [4, 5],
        "South Troupe": [11, 12, 13],
        "Unplaced": [7, 8],
    }
    credits = [
        (film_id, name)
        for name, film_ids in films_by_name.items()
        for film_id in film_ids
    ]
    data_dir = catalogue(
        movies=[film(*row) for row in years.items()],
        actors=[*credits, (1, "Zoé Ash"), (1, " "), (None, "Nobody")],
        crew=[(13, "Director", "zoé ash"), (14, None, "Ever Present")],
    )
    films_by_person = defaultdict(list)
    for row in jobs.resolve_people(spark, data_dir).orderBy("id").collect():
        films_by_person[row.person_id, row.person_name].append(row.id)
    assert len({person_id for person_id, _ in films_by_person}) == len(films_by_person)
    assert sorted(
        (name, film_ids) for (_, name), film_ids in films_by_person.items()
    ) == [
        ("Comeback", [3, 6]),
        ("Ever Present", [1]),
        ("Ever Present", [3, 14]),
        ("North Troupe", [4, 5]),
        ("Old Friend", [3, 6]),
        ("South Troupe", [11, 12, 13]),
        ("Two At Once", [4, 5]),
        ("Two At Once", [7, 11, 12, 13, 14]),
        ("Unplaced", [7, 8]),
        ("Zoé Ash", [1, 2]),
        # Films 4 and 13 share a colleague, and the undated film is also assigned to their connected component.
        ("Zoé Ash", [3, 4, 7, 13]),
    ]


@pytest.mark.parametrize(
    ("tables", "min_precision"), [("large_data", 0.85), ("medium_data", 0.7)]
)
def test_entity_resolution_disambiguates_injected_name_collisions(
    spark, request, tables, min_precision
):
    """The smaller catalogue has few recurring casts, so shared colleagues cause more false merges."""
    data_dir = request.getfixturevalue(tables)
    credits = collect_rows(
        run_sql(data_dir, f"SELECT id, name FROM ({CREDITS}) ORDER BY ALL")
    )
    eligible_names = [
        name for name, n in Counter(name for _, name in credits).items() if 4 <= n <= 40
    ]
    aliases = {
        name: f"Namesake {n // 2}"
        for n, name in enumerate(random.Random(2).sample(eligible_names, 200))
    }
    rows = [(film_id, aliases.get(name, name), name) for film_id, name in credits]
    films_df = Catalogue(spark, data_dir).films("date")
    resolved_df = resolve_people(
        create_literal_df(spark, rows, "id long, name string, truth string"), films_df
    )
    aliased_rows = resolved_df.filter("name != truth").collect()

    def count_pairs(*columns):
        return sum(
            math.comb(n, 2)
            for n in Counter(
                tuple(row[c] for c in columns) for row in aliased_rows
            ).values()
        )

    precision, recall = (
        count_pairs("person_id", "truth") / count_pairs(column)
        for column in ("person_id", "truth")
    )
    assert (
        count_pairs("truth") / count_pairs("name") < 0.65
        and precision > min_precision
        and recall > 0.8
    )
