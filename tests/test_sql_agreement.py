"""Check that every job with a SQL equivalent returns the same columns, types and rows as its reference query."""

import pytest

from reelmart.analytics import jobs as analytics
from reelmart.analytics import sql as analytics_sql
from reelmart.changes import jobs as changes
from reelmart.changes import sql as changes_sql
from reelmart.models import jobs as models
from reelmart.models import sql as models_sql
from reelmart.network import jobs as network
from reelmart.network import sql as network_sql
from reelmart.plans import jobs as plans
from reelmart.plans import sql as plans_sql
from reelmart.quality import jobs as quality
from reelmart.quality import sql as quality_sql
from reelmart.runtime.session import session_settings
from reelmart.streaming import jobs as streaming
from reelmart.streaming import sql as streaming_sql
from tests.helpers import assert_matches_sql

JOBS_AND_SQL = {
    plans.catalog_lake_tables: plans_sql.LAKE_COLUMNS,
    plans.publish_lake_to_raw: quality_sql.TABLE_DESCRIPTIONS,
    plans.publish_checked_tables: plans_sql.CHECKED_PUBLICATION,
    plans.build_warehouse: plans_sql.BUILT_MODELS,
    models.stg_movies: models_sql.CLEAN_FILMS,
    models.stg_themes: models_sql.DISTINCT_THEMES,
    models.stg_theme_singles: models_sql.THEME_SINGLES,
    models.movies_by_year: models_sql.MOVIES_BY_YEAR,
    models.movies_by_year_theme: models_sql.MOVIES_BY_YEAR_THEME,
    models.movies_by_year_genre: models_sql.MOVIES_BY_YEAR_GENRE,
    models.themed_films: models_sql.THEMED_FILMS,
    models.rejected_movies: models_sql.REJECTED_MOVIES,
    models.film_theme_groups: models_sql.FILM_THEME_GROUPS,
    quality.quality_check_report: quality_sql.CHECK_REPORT,
    quality.null_id_rows: quality_sql.NULL_ID_ROWS,
    quality.dedupe_child_tables: quality_sql.CHILD_TABLE_REPEATS,
    quality.reused_film_ids: quality_sql.REUSED_FILM_IDS,
    quality.repeated_release_keys: quality_sql.REPEATED_RELEASE_KEYS,
    quality.foreign_key_report: quality_sql.FOREIGN_KEY_REPORT,
    quality.mart_reconciliation: quality_sql.MART_RECONCILIATION,
    quality.table_row_counts: quality_sql.TABLE_ROW_COUNTS,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.hot_film_ids: quality_sql.HOT_FILM_IDS,
    quality.unmapped_themes: quality_sql.UNMAPPED_THEMES,
    quality.duplicate_film_candidates: quality_sql.DUPLICATE_FILM_CANDIDATES,
    quality.name_spelling_variants: quality_sql.NAME_SPELLING_VARIANTS,
    quality.label_spelling_variants: quality_sql.LABEL_SPELLING_VARIANTS,
    quality.suggest_lookup_additions: quality_sql.LOOKUP_ADDITIONS,
    quality.runtime_outliers: quality_sql.RUNTIME_OUTLIERS,
    quality.suggest_release_years: quality_sql.SUGGESTED_RELEASE_YEARS,
    analytics.theme_rollup: analytics_sql.THEME_ROLLUP,
    analytics.theme_share_by_year: analytics_sql.THEME_SHARE_BY_YEAR,
    analytics.weighted_year_theme: analytics_sql.WEIGHTED_YEAR_THEME,
    analytics.yearly_trend: analytics_sql.YEARLY_TREND,
    analytics.country_language_cube: analytics_sql.COUNTRY_LANGUAGE_CUBE,
    analytics.film_profile: analytics_sql.FILM_PROFILE,
    analytics.completeness_by_year: analytics_sql.COMPLETENESS_BY_YEAR,
    analytics.top_rated_by_genre_decade: analytics_sql.TOP_RATED_BY_GENRE_DECADE,
    analytics.studio_scorecard: analytics_sql.STUDIO_SCORECARD,
    analytics.actor_careers: analytics_sql.ACTOR_CAREERS,
    analytics.costar_pairs: analytics_sql.COSTAR_PAIRS,
    analytics.director_actor_partnerships: analytics_sql.DIRECTOR_ACTOR_PARTNERSHIPS,
    analytics.people_dimension: analytics_sql.PEOPLE_DIMENSION,
    analytics.country_coproductions: analytics_sql.COUNTRY_COPRODUCTIONS,
    analytics.theme_association_rules: analytics_sql.THEME_ASSOCIATION_RULES,
    analytics.first_release_per_film: analytics_sql.FIRST_RELEASE_PER_FILM,
    analytics.theatrical_to_digital_window: analytics_sql.THEATRICAL_TO_DIGITAL_WINDOW,
    analytics.release_calendar: analytics_sql.RELEASE_CALENDAR,
    analytics.age_rating_as_of: analytics_sql.AGE_RATING_AS_OF,
    analytics.release_waves: analytics_sql.RELEASE_WAVES,
    analytics.release_competition: analytics_sql.RELEASE_COMPETITION,
    changes.upsert_movie_updates: changes_sql.EDITED_MOVIES,
    changes.incremental_mart_refresh: changes_sql.EDITED_MOVIES_BY_YEAR,
    changes.movie_history: changes_sql.MOVIE_HISTORY,
    changes.catalogue_change_report: changes_sql.CATALOGUE_CHANGES,
    streaming.stream_distinct_credits: streaming_sql.DISTINCT_CREDITS,
    streaming.stream_release_checks: streaming_sql.RELEASE_VERDICT_COUNTS,
    streaming.stream_year_theme_mart: models_sql.MOVIES_BY_YEAR_THEME,
    streaming.stream_latest_film_state: streaming_sql.LATEST_FILM_STATE,
    streaming.stream_update_activity: streaming_sql.UPDATE_ACTIVITY,
    streaming.stream_edit_sessions: streaming_sql.EDIT_SESSIONS,
    quality.merge_duplicate_films: quality_sql.MERGED_FILMS,
    changes.catalog_changing_tables: changes_sql.MONTHLY_TABLE_SIZES,
    network.similar_films_by_cast: network_sql.SIMILAR_FILMS_BY_CAST,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", JOBS_AND_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_stored_tables(spark, small_data, job):
    assert_matches_sql(job(spark, small_data), small_data, JOBS_AND_SQL[job])


@parametrize_jobs
def test_matches_sql_on_edge_cases_and_skew_in_non_utc_timezone(
    spark, large, odd_data, job
):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_sql(job(spark, odd_data), odd_data, JOBS_AND_SQL[job])
