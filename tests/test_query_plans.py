"""The shape of the plans: what is read, what is pushed into the scan, and what never appears."""

import re
from collections import Counter

import pytest

from reelmart.analytics import jobs as analytics
from reelmart.changes import jobs as changes
from reelmart.changes.edits import monthly_batches
from reelmart.models import jobs as models
from reelmart.operators.joins import lookup_join
from reelmart.quality import jobs as quality
from reelmart.runtime.session import session_settings
from reelmart.runtime.sizing import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK
from reelmart.sources.tables import load
from tests.helpers import physical_plan


@pytest.fixture(autouse=True)
def whole_plans(spark, large):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield


@pytest.mark.parametrize(
    "job",
    [
        models.themed_films,
        models.shuffle_cast_per_film,
        quality.foreign_key_report,
        quality.duplicate_film_candidates,
        quality.runtime_outliers,
        analytics.actor_careers,
        analytics.country_language_cube,
        analytics.release_competition,
        analytics.studio_scorecard,
        analytics.top_rated_by_genre_decade,
        analytics.weighted_year_theme,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_read_no_long_text_and_need_no_cross_join_single_task_or_python(
    spark, small_data, job
):
    plan = physical_plan(job(spark, small_data))
    assert not re.search(
        "description|Cartesian|NestedLoop|SinglePartition|Python", plan
    )


def test_filters_reach_every_scan_of_a_table_that_is_split_by_hot_keys(
    spark, small_data
):
    scans = re.findall(
        r"PushedFilters: .*",
        physical_plan(analytics.release_competition(spark, small_data)),
    )
    assert scans and all("EqualTo(type,Theatrical)" in scan for scan in scans)


def test_a_month_of_edits_is_a_range_in_the_scan(spark, small_data):
    plan = physical_plan(
        monthly_batches(load(spark, small_data, "movie_updates")).popitem()[1]
    )
    assert "GreaterThanOrEqual(received_at" in plan and "LessThan(received_at" in plan


def test_the_change_report_needs_no_window(spark, small_data):
    assert "Window" not in physical_plan(
        changes.catalogue_change_report(spark, small_data)
    )


@pytest.mark.parametrize("n_films, is_salted", [(10, False), (40, True)])
def test_a_lookup_join_is_salted_only_if_a_key_is_hot(spark, n_films, is_salted):
    credits = spark.range(n_films).selectExpr("id", "id - id AS actor")
    plan = physical_plan(lookup_join(credits, spark.range(3).toDF("actor"), ["actor"]))
    assert ("_salt" in plan) == is_salted and "Union" not in plan


@pytest.mark.parametrize(
    "job",
    [
        analytics.country_language_cube,
        analytics.weighted_year_theme,
        analytics.studio_scorecard,
        analytics.release_competition,
    ],
    ids=lambda job: job.__name__,
)
def test_large_inputs_do_not_multiply_the_scans_of_a_plan(spark, small_data, job):
    def scans() -> Counter:
        return Counter(
            re.findall(r"(\w+)\.parquet\]", physical_plan(job(spark, small_data)))
        )

    when_large = scans()
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "10m",
            ROWS_PER_TASK: DEFAULT_ROWS_PER_TASK,
        },
    ):
        assert when_large <= scans()
