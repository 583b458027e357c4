"""Analytics jobs for the catalogue in `data_dir`."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmart.analytics import associations, dashboard, films, people, releases
from reelmart.functions.randomness import DEFAULT_SEED
from reelmart.models.catalogue import Catalogue
from reelmart.models.marts import DEFAULT_MAX_YEAR
from reelmart.models.staging import (
    directors,
    get_film_theme_groups,
    join_distinct_labels,
    select_valid_labels,
)
from reelmart.operators.joins import find_hot_keys, lookup_join
from reelmart.operators.sampling import sample_per_key
from reelmart.runtime.scratch import materialize
from reelmart.runtime.sizing import has_small_input, rows_per_task
from reelmart.schemas import ACTORS, CREW, MOVIES, RELEASES, THEMES
from reelmart.sinks.warehouse import MAIN, Warehouse
from reelmart.sources.tables import load, load_tables


def theme_rollup(
    spark: SparkSession, data_dir: str, max_year: int = DEFAULT_MAX_YEAR
) -> DataFrame:
    """Roll up the year-theme mart to decades, themes and a grand total, with exact means."""
    return dashboard.theme_rollup(Catalogue(spark, data_dir).year_theme_mart(max_year))


def theme_share_by_year(
    spark: SparkSession, data_dir: str, max_year: int = DEFAULT_MAX_YEAR
) -> DataFrame:
    """Rank each year's theme groups by share of films, and include their previous-year share."""
    return dashboard.theme_share_by_year(
        Catalogue(spark, data_dir).year_theme_mart(max_year)
    )


def weighted_year_theme(
    spark: SparkSession, data_dir: str, max_year: int = DEFAULT_MAX_YEAR
) -> DataFrame:
    """Build the year-theme mart without sampling noise by weighting each film equally across its theme groups."""
    catalogue = Catalogue(spark, data_dir)
    theme_groups = get_film_theme_groups(catalogue["themes"], catalogue["theme_groups"])
    return dashboard.weighted_year_theme(
        catalogue.films("date", "minute"), theme_groups, max_year
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly trends: change in film count, cumulative catalogue size and five-year moving average runtime."""
    return dashboard.yearly_trend(Catalogue(spark, data_dir).films("date", "minute"))


def country_language_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct films by country, language and decade, with all subtotals."""
    catalogue = Catalogue(spark, data_dir)
    return dashboard.country_language_cube(
        catalogue.films("date"), catalogue["countries"], catalogue["languages"]
    )


def film_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `main.film_profile`: one denormalized row per film from all nine tables, for search and export."""
    profile = films.film_profile(load_tables(spark, data_dir))
    return Warehouse(spark, output_dir).materialize_table(profile, "film_profile", MAIN)


def completeness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many films per year have a description, runtime, cast, director, theme and release."""
    return films.completeness_by_year(
        load_tables(spark, data_dir, [MOVIES, ACTORS, CREW, THEMES, RELEASES])
    )


def top_rated_by_genre_decade(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """List the top-rated films for each genre and decade."""
    catalogue = Catalogue(spark, data_dir)
    return films.top_rated_by_genre_decade(
        catalogue.films("name", "date", "rating"), catalogue["genres"], k
    )


def studio_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each studio: film count, active years, median runtime, mean rating and top-rated film."""
    catalogue = Catalogue(spark, data_dir)
    return films.studio_scorecard(
        catalogue.films("date", "minute", "rating"), catalogue["studios"]
    )


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate runtime quantiles per genre, since the marts' means do not show the distribution."""
    catalogue = Catalogue(spark, data_dir)
    return films.approx_runtime_quantiles(
        catalogue.films("minute"), catalogue["genres"]
    )


def sample_films_per_year(
    spark: SparkSession, data_dir: str, n: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible, weighted sample of films, stratified by release year, for manual review."""
    return sample_per_key(
        Catalogue(spark, data_dir).films("name", "date"), ["date"], n, seed
    )


def actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each actor's career: film count, active years, longest streak and longest gap."""
    return people.actor_careers(Catalogue(spark, data_dir).credits("date"))


def costar_pairs(
    spark: SparkSession, data_dir: str, min_films: int = people.MIN_SHARED_FILMS
) -> DataFrame:
    """Find pairs of actors who appear together in at least `min_films` films."""
    return people.costar_pairs(Catalogue(spark, data_dir).credits("date"), min_films)


def director_actor_partnerships(
    spark: SparkSession, data_dir: str, min_films: int = people.MIN_SHARED_FILMS
) -> DataFrame:
    """Find frequent director-actor pairs and the mean rating of their shared films."""
    catalogue = Catalogue(spark, data_dir)
    director_credits = join_distinct_labels(
        catalogue.films("rating"), directors(catalogue["crew"]), "name"
    )
    return people.director_actor_partnerships(
        director_credits, catalogue.credits(), min_films
    )


def people_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Give every name in cast and crew a compact key in `main.people`, and store `main.credits` by that key."""
    warehouse = Warehouse(spark, output_dir)
    all_credits = people.union_credits(
        load(spark, data_dir, "actors"), load(spark, data_dir, "crew")
    )
    credits = materialize(all_credits.distinct(), "credits")
    # The dimension already counts credits per name, so reuse those counts to detect hot keys for the join below.
    people_with_counts = people.people_dimension(credits, "n_credits")
    skew_observation = Observation()
    observed = people_with_counts.observe(
        skew_observation, (F.max("n_credits") > rows_per_task(spark)).alias("is_hot")
    )
    dimension = warehouse.materialize_table(observed.drop("n_credits"), "people", MAIN)
    is_skewed = (
        not (has_small_input(dimension) or has_small_input(credits))
        and skew_observation.get["is_hot"]
    )
    hot_keys = (
        find_hot_keys(people_with_counts, ["name"], size="n_credits")
        if is_skewed
        else None
    )
    warehouse.materialize_table(
        people.keyed_credits(credits, dimension, hot_keys), "credits", MAIN
    )
    return dimension


def approx_actors_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch of each year's actors in `main.actor_sketches`, and estimate years, decades and the total."""
    catalogue = Catalogue(spark, data_dir)
    credits = lookup_join(
        select_valid_labels(catalogue["actors"], "name"),
        catalogue.films("date"),
        ["id"],
    )
    sketches = people.yearly_actor_sketches(credits)
    return people.actors_by_period(
        Warehouse(spark, output_dir).materialize_table(sketches, "actor_sketches", MAIN)
    )


def country_coproductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of countries co-produces films."""
    catalogue = Catalogue(spark, data_dir)
    return associations.country_coproductions(
        join_distinct_labels(catalogue.films(), catalogue["countries"], "country")
    )


def theme_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between themes to inform changes to the theme group lookup."""
    catalogue = Catalogue(spark, data_dir)
    return associations.theme_association_rules(
        join_distinct_labels(catalogue.films(), catalogue["themes"], "theme")
    )


def first_release_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each film's first release and its offset from the film's stated year."""
    catalogue = Catalogue(spark, data_dir)
    return releases.first_release_per_film(
        catalogue.films("date"), catalogue["releases"]
    )


def theatrical_to_digital_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from theatrical opening to digital release by country and year."""
    catalogue = Catalogue(spark, data_dir)
    return releases.theatrical_to_digital_window(
        catalogue.films(), catalogue["releases"]
    )


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series of release counts, with one column per release type."""
    return releases.release_calendar(load(spark, data_dir, "releases"))


def age_rating_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age rating in effect on each release date, per film and country."""
    return releases.age_rating_as_of(load(spark, data_dir, "releases"))


def release_waves(
    spark: SparkSession, data_dir: str, gap_days: int = releases.WAVE_GAP_DAYS
) -> DataFrame:
    """Sessionize each film's releases into waves, separating the initial rollout from later reissues."""
    catalogue = Catalogue(spark, data_dir)
    return releases.release_waves(catalogue.films(), catalogue["releases"], gap_days)


def release_competition(
    spark: SparkSession, data_dir: str, days: int = releases.COMPETITION_WINDOW_DAYS
) -> DataFrame:
    """Count competing openings in the same country within `days` days of each theatrical opening."""
    return releases.release_competition(load(spark, data_dir, "releases"), days)
