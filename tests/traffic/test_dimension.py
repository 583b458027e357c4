from itertools import product

import pytest

from reelmart.analytics import jobs, people
from tests.helpers import simulate_large_tables, assert_same_rows, physical_plan


@pytest.mark.parametrize("rows_per_task", [1000, 100])
def test_credits_are_aggregated_once_with_or_without_name_skew(
    spark, catalogue, shuffled, rows_per_task
):
    names = [f"Actor {n:03}" for n in range(100)]
    data = catalogue(actors=product(range(200), names))

    def run_job():
        with simulate_large_tables(spark, rows_per_task):
            return jobs.people_dimension(spark, data)

    rows, metrics = shuffled(run_job)
    assert_same_rows(
        rows,
        [
            (person_key, name, 200, 0, None)
            for person_key, name in enumerate(names, start=1)
        ],
    )
    assert metrics["read"] < 3.5 * 20_000 and metrics["records"] < 2.5 * 20_000


def test_name_with_many_roles_in_one_film_is_salted(
    spark, large, catalogue, monkeypatch
):
    plans = []
    original_keyed_credits = people.keyed_credits

    def capture_plan(*args):
        keyed_df = original_keyed_credits(*args)
        plans.append(physical_plan(keyed_df))
        return keyed_df

    monkeypatch.setattr(people, "keyed_credits", capture_plan)
    data = catalogue(crew=[(1, f"Role {n}", "Ann") for n in range(40)])
    assert_same_rows(jobs.people_dimension(spark, data), [(1, "Ann", 0, 1, "Role 0")])
    assert "_salt" in plans[0] and spark.table("main.credits").count() == 40


def test_film_is_counted_once_despite_duplicates_missing_values_and_multiple_roles(
    spark, large, catalogue
):
    data = catalogue(
        actors=product([1, 1, 2, None], ["Ann", "", None]),
        crew=[
            *product([1, 1, None], ["Editor", "Director", "", None], ["Ann"]),
            (3, None, "Bob"),
            (3, "Editor", ""),
        ],
    )
    assert_same_rows(
        jobs.people_dimension(spark, data),
        [(1, "Ann", 2, 1, "Director"), (2, "Bob", 0, 1, None)],
    )
    expected_cast = [(film_id, 1, "cast", None) for film_id in (1, 2)]
    expected_crew = [(1, 1, "crew", role) for role in ("Editor", "Director", None)] + [
        (3, 2, "crew", None)
    ]
    assert_same_rows(spark.table("main.credits"), expected_cast + expected_crew)


def test_empty_catalogue_returns_no_people(spark, large, catalogue):
    assert_same_rows(jobs.people_dimension(spark, catalogue()), [])
    assert_same_rows(spark.table("main.credits"), [])
