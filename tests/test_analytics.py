"""Tests for reports with no SQL equivalent, and boundary cases for those that have one."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest

from reelmart.analytics import jobs
from reelmart.analytics.people import actors_in_span
from reelmart.models.sql import CLEAN_FILMS, CREDITS, FILM_GENRES
from tests.helpers import assert_same_rows, film, collect_rows, run_sql


def make_release(film_id, day_offset, release_type="Theatrical", rating=None):
    return (
        film_id,
        "Estra",
        date(2020, 1, 1) + timedelta(day_offset),
        release_type,
        rating,
    )


def test_approx_actor_counts_are_within_tolerance_for_periods_and_year_ranges(
    spark, medium_data
):
    sql = f"""
        SELECT 'year', date, count(DISTINCT name) FROM ({CREDITS}) GROUP BY ALL
        UNION ALL SELECT 'decade', date // 10 * 10, count(DISTINCT name) FROM ({CREDITS}) GROUP BY ALL
        UNION ALL SELECT 'total', NULL, count(DISTINCT name) FROM ({CREDITS})
    """
    exact_counts = {
        (level, start): n for level, start, n in collect_rows(run_sql(medium_data, sql))
    }
    approx_counts = {
        (level, start): n
        for level, start, n in collect_rows(
            jobs.approx_actors_by_year(spark, medium_data)
        )
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)

    [(exact_range_count,)] = collect_rows(
        run_sql(
            medium_data,
            f"SELECT count(DISTINCT name) FROM ({CREDITS}) WHERE date BETWEEN 1995 AND 2012",
        )
    )
    assert actors_in_span(
        spark.table("main.actor_sketches"), 1995, 2012
    ).first().n_actors == pytest.approx(exact_range_count, rel=0.03)


def test_runtime_quantile_rank_error_is_within_one_percent(spark, medium_data):
    sql = f"""
        SELECT genre, list(minute ORDER BY minute)
        FROM ({CLEAN_FILMS}) JOIN ({FILM_GENRES}) USING (id) WHERE minute IS NOT NULL GROUP BY genre
    """
    runtimes_by_genre = dict(collect_rows(run_sql(medium_data, sql)))
    estimates = collect_rows(jobs.approx_runtime_quantiles(spark, medium_data))
    assert {genre: n for genre, n, *_ in estimates} == {
        genre: len(runtimes) for genre, runtimes in runtimes_by_genre.items()
    }
    for genre, n, *quantiles in estimates:
        for probability, value in zip([0.1, 0.5, 0.9, 0.99], quantiles):
            assert value in runtimes_by_genre[genre]
            assert (
                bisect_left(runtimes_by_genre[genre], value)
                <= (probability + 0.01) * n + 1
            )
            assert (
                bisect_right(runtimes_by_genre[genre], value)
                >= (probability - 0.01) * n - 1
            )


def test_stratified_sample_covers_every_year_without_low_id_bias(spark, medium_data):
    year_stats = collect_rows(
        run_sql(
            medium_data,
            f"SELECT date, count(*), median(id) FROM ({CLEAN_FILMS}) GROUP BY date",
        )
    )
    film_counts = {year: n for year, n, _ in year_stats}
    median_ids = {year: median for year, _, median in year_stats}
    sample = jobs.sample_films_per_year(spark, medium_data).collect()
    assert Counter(row.date for row in sample) == {
        year: min(n, 20) for year, n in film_counts.items()
    }
    assert all(
        row.weight == pytest.approx(max(film_counts[row.date] / 20, 1))
        for row in sample
    )
    below_median = [
        row.id < median_ids[row.date] for row in sample if film_counts[row.date] > 20
    ]
    assert sum(below_median) / len(below_median) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(below_median))
    )


def test_joining_credits_to_people_dimension_restores_distinct_credits(spark, odd_data):
    people_df = jobs.people_dimension(spark, odd_data)
    joined_df = (
        spark.table("main.credits")
        .join(people_df, "person_key")
        .select("id", "name", "credit_type", "role")
    )
    sql = """
        FROM (SELECT id, name, 'cast', NULL FROM actors UNION SELECT id, name, 'crew', nullif(role, '') FROM crew)
        WHERE id IS NOT NULL AND name <> ''
    """
    assert_same_rows(joined_df, run_sql(odd_data, sql))


def test_gap_of_exactly_90_days_does_not_start_new_release_wave(spark, catalogue):
    data_dir = catalogue(
        movies=[film(1)],
        releases=[
            make_release(1, 0),
            make_release(1, 90),
            make_release(1, 90),
            make_release(1, 181),
        ],
    )
    assert_same_rows(
        jobs.release_waves(spark, data_dir).select("wave_no", "n_days"),
        [(1, 2), (2, 1)],
    )


def test_release_competition_counts_other_films_within_seven_days(spark, catalogue):
    data_dir = catalogue(
        releases=[
            make_release(1, 0),
            make_release(1, 1),
            make_release(2, 0),
            make_release(3, 8),
            make_release(4, 0, "Digital"),
        ]
    )
    competition_df = jobs.release_competition(spark, data_dir).selectExpr(
        "id", "day(date)", "n_rivals", "n_same_day"
    )
    assert_same_rows(
        competition_df, [(1, 1, 1, 1), (1, 2, 2, 0), (2, 1, 2, 1), (3, 9, 1, 0)]
    )


def test_release_window_ignores_digital_release_before_theatrical(spark, catalogue):
    releases = [
        make_release(1, 10),
        make_release(1, 5, "Digital"),
        make_release(1, 40, "Digital"),
        make_release(2, 3),
        make_release(2, 3, "Digital"),
    ]
    data_dir = catalogue(
        movies=[film(1), film(2), film(3)],
        releases=[*releases, make_release(3, 9), make_release(3, 8, "Digital")],
    )
    assert_same_rows(
        jobs.theatrical_to_digital_window(spark, data_dir),
        [("Estra", 2020, 3, 2, 15.0)],
    )


def test_actor_careers_report_streaks_and_gaps(spark, catalogue):
    years = [1990, 1991, 1991, 1995, 1996, 1997, 1999]
    data_dir = catalogue(
        movies=[film(*row) for row in enumerate(years)],
        actors=[(film_id, "Ann") for film_id in range(len(years))],
    )
    assert_same_rows(
        jobs.actor_careers(spark, data_dir), [("Ann", 7, 1990, 1999, 6, 3, 3)]
    )
