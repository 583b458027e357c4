import math
from collections import defaultdict
from hashlib import md5

import pytest

from reelmart.models import jobs, marts, staging
from reelmart.models.catalogue import Catalogue
from reelmart.runtime.session import session_settings
from tests.helpers import assert_same_rows, physical_plan, collect_rows, run_sql
from tests.worked_example import MOVIES, THEME_GROUPS, THEMES, YEAR_THEME_MART


@pytest.fixture
def data(catalogue):
    return catalogue(movies=MOVIES, themes=THEMES, theme_groups=THEME_GROUPS)


def test_stg_movies_rejects_duplicate_id_even_if_one_row_has_no_year(spark, data):
    assert sorted(row.id for row in jobs.stg_movies(spark, data).collect()) == [
        1,
        2,
        3,
        4,
        7,
        8,
    ]
    assert spark.catalog.getTable("staged.stg_movies").tableType == "VIEW"
    rejected_df = jobs.rejected_movies(spark, data).select("id", "id_count", "reason")
    assert_same_rows(
        rejected_df, [(5, 2, "reused_id"), (5, 2, "both"), (6, 1, "no_year")]
    )


def test_yearly_mart_is_sorted_and_keeps_future_years(spark, data):
    assert collect_rows(jobs.movies_by_year(spark, data)) == [
        (2020, 4, 90.0),
        (2024, 1, 120.0),
        (2025, 1, 60.0),
    ]


def test_theme_mart_distinguishes_missing_from_unmapped_themes(spark, data):
    jobs.movies_by_year_theme(spark, data)
    assert_same_rows(spark.table("main.movies_by_year_theme"), YEAR_THEME_MART)


def test_theme_mart_respects_max_year_and_seed(spark, data):
    assert md5(b"4:7:Comedy").hexdigest() < md5(b"4:7:Drama").hexdigest()
    mart_df = jobs.movies_by_year_theme(spark, data, max_year=2025, seed=4).filter(
        "date > 2020"
    )
    assert_same_rows(mart_df, [(2024, "Comedy", 1, 120, 1), (2025, "Comedy", 1, 60, 1)])


def test_views_match_dataframe_models(spark, odd_data):
    catalogue = Catalogue(spark, odd_data)
    assert_same_rows(
        jobs.stg_movies(spark, odd_data), staging.stg_movies(catalogue["movies"])
    )
    assert_same_rows(
        jobs.stg_themes(spark, odd_data), staging.stg_themes(catalogue["themes"])
    )
    assert_same_rows(
        jobs.stg_theme_singles(spark, odd_data, seed=5), catalogue.theme_singles(seed=5)
    )


def test_theme_mart_prunes_text_columns_and_joins_without_extra_shuffle(
    spark, small_data
):
    catalogue = Catalogue(spark, small_data)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 3000}):
        plan = physical_plan(
            marts.movies_by_year_theme(
                staging.stg_movies(catalogue["movies"]), catalogue.theme_singles()
            )
        )
    assert "struct<id:bigint,date:int,minute:bigint>" in plan
    assert (
        plan.count("BroadcastHashJoin"),
        plan.count("SortMergeJoin"),
        plan.count("Exchange hash"),
    ) == (1, 1, 3)
    assert "Window" not in plan and "Python" not in plan


def test_random_genre_per_film_samples_one_genre_uniformly(spark, medium_data):
    sql = "SELECT id, list_sort(list(DISTINCT genre)) FROM genres WHERE id IS NOT NULL AND genre <> '' GROUP BY id"
    genres_by_film = dict(collect_rows(run_sql(medium_data, sql)))
    samples = collect_rows(jobs.random_genre_per_film(spark, medium_data))
    assert sorted((film_id, n) for film_id, _, n in samples) == sorted(
        (film_id, len(genres)) for film_id, genres in genres_by_film.items()
    )
    assert all(genre in genres_by_film[film_id] for film_id, genre, _ in samples)
    is_first_genre = [
        genre == genres_by_film[film_id][0] for film_id, genre, n in samples if n == 2
    ]
    assert sum(is_first_genre) / len(is_first_genre) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(is_first_genre))
    )


def test_shuffle_cast_per_film_assigns_unbiased_random_ranks(spark, medium_data):
    shuffled = collect_rows(jobs.shuffle_cast_per_film(spark, medium_data))
    cast_sql = "SELECT DISTINCT * FROM actors WHERE id IS NOT NULL AND name <> ''"
    sql = f"SELECT *, count(*) OVER (PARTITION BY id) FROM ({cast_sql})"
    assert_same_rows([row[:3] for row in shuffled], run_sql(medium_data, sql))
    ranks_by_film = defaultdict(list)
    for film_id, _, _, rank in sorted(shuffled):
        ranks_by_film[film_id].append(rank)
    assert all(
        sorted(ranks) == list(range(1, len(ranks) + 1))
        for ranks in ranks_by_film.values()
    )
    first_before_last = [
        ranks[0] < ranks[-1] for ranks in ranks_by_film.values() if len(ranks) > 1
    ]
    assert sum(first_before_last) / len(first_before_last) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(first_before_last))
    )
