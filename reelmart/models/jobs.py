"""Jobs that build one staging model or mart from the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.randomness import DEFAULT_SEED
from reelmart.models import marts, staging, views
from reelmart.models.catalogue import Catalogue
from reelmart.operators.keys import count_by_key
from reelmart.operators.sampling import sample_one_per_key, with_random_rank
from reelmart.schemas import TABLES
from reelmart.sinks.warehouse import LAKE, MAIN, QUARANTINE, Warehouse, table_name
from reelmart.sources.tables import load, table_path


def _register_source_table(warehouse: Warehouse, data_dir: str, name: str) -> str:
    """Register a source as an external table and return its name. Views can only reference catalog tables."""
    warehouse.link_table(
        f"{name}_parquet", LAKE, table_path(data_dir, name), TABLES[name].schema
    )
    return table_name(f"{name}_parquet", LAKE)


def stg_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expose the films that have a release year and an id of their own as view `staged.stg_movies`."""
    warehouse = Warehouse(spark, output_dir)
    return warehouse.materialize_view(
        "stg_movies",
        views.stg_movies_view(_register_source_table(warehouse, data_dir, "movies")),
    )


def stg_themes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the `staged.stg_themes` view of deduplicated film themes."""
    warehouse = Warehouse(spark, output_dir)
    return warehouse.materialize_view(
        "stg_themes",
        views.stg_themes_view(_register_source_table(warehouse, data_dir, "themes")),
    )


def stg_theme_singles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create the `staged.stg_theme_singles` view with one randomly sampled theme group per film."""
    warehouse = Warehouse(spark, output_dir)
    themes, lookup = (
        _register_source_table(warehouse, data_dir, name)
        for name in ("themes", "theme_groups")
    )
    return warehouse.materialize_view(
        "stg_theme_singles", views.stg_theme_singles_view(themes, lookup, seed)
    )


def movies_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `main.movies_by_year`: film count and average runtime per release year."""
    mart = marts.movies_by_year(Catalogue(spark, data_dir).films("date", "minute"))
    return (
        Warehouse(spark, output_dir)
        .materialize_table(mart, "movies_by_year", MAIN)
        .orderBy("date")
    )


def movies_by_year_theme(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_year: int = marts.DEFAULT_MAX_YEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rebuild `main.movies_by_year_theme`: film count and total length per release year and theme group."""
    mart = Catalogue(spark, data_dir).year_theme_mart(max_year, seed)
    return Warehouse(spark, output_dir).materialize_table(
        mart, "movies_by_year_theme", MAIN
    )


def movies_by_year_genre(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_year: int = marts.DEFAULT_MAX_YEAR,
) -> DataFrame:
    """Rebuild `main.movies_by_year_genre`, counting each film once per genre."""
    catalogue = Catalogue(spark, data_dir)
    mart = marts.movies_by_year_genre(
        catalogue.films("date", "minute", "rating"), catalogue["genres"], max_year
    )
    return Warehouse(spark, output_dir).materialize_table(
        mart, "movies_by_year_genre", MAIN
    )


def themed_films(
    spark: SparkSession,
    data_dir: str,
    max_year: int = marts.DEFAULT_MAX_YEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """List the films in the year-and-theme mart with their assigned theme group, for drill-down."""
    catalogue = Catalogue(spark, data_dir)
    return marts.build_themed_films(
        catalogue.films("name", "date", "minute"),
        catalogue.theme_singles(seed),
        max_year,
    )


def rejected_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the film rows dropped by staging to `quarantine.rejected_movies`, with a rejection reason."""
    rejected = staging.rejected_movies(load(spark, data_dir, "movies"))
    return Warehouse(spark, output_dir).materialize_table(
        rejected, "rejected_movies", QUARANTINE
    )


def film_theme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every film to all its theme groups, with its theme count per group."""
    return staging.count_themes_per_film_group(
        load(spark, data_dir, "themes"), load(spark, data_dir, "theme_groups")
    )


def random_genre_per_film(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one genre per film, so that films can be counted by genre without double counting."""
    genres = staging.select_valid_labels(
        load(spark, data_dir, "genres"), "genre"
    ).distinct()
    return sample_one_per_key(genres, ["id"], seed).join(
        count_by_key(genres, ["id"], "n_choices"), "id"
    )


def shuffle_cast_per_film(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank each film's cast in random order and add the cast size, for unbiased sampling per film."""
    cast = staging.select_valid_labels(
        load(spark, data_dir, "actors"), "name"
    ).distinct()
    return with_random_rank(cast, ["id"], seed, out="rn", size="cast_size")
