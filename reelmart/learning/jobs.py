"""ML jobs over the catalogue in `data_dir`. Models are written to the `models` layer and their metrics to `audit`."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics.people import union_credits
from reelmart.learning import gaps, identities, related, segments, themes
from reelmart.learning.traits import to_distinct_features
from reelmart.models.catalogue import Catalogue
from reelmart.models.staging import select_valid_labels
from reelmart.operators.joins import lookup_join
from reelmart.runtime.scratch import materialize
from reelmart.sinks.warehouse import MAIN, MODELS, Warehouse


def predict_film_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a rating model on year, runtime, genres, themes, studios and crew, and predict missing ratings."""
    return gaps.predict_ratings(
        Catalogue(spark, data_dir), Warehouse(spark, output_dir)
    )


def impute_runtime(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing runtimes, which the marts have to skip, from genres, cast size and release types."""
    return gaps.impute_runtimes(
        Catalogue(spark, data_dir), Warehouse(spark, output_dir)
    )


def predict_theme_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_features: int = themes.N_FEATURES,
) -> DataFrame:
    """Predict a theme group from descriptions and genres for films that have none."""
    catalogue = Catalogue(spark, data_dir)
    tables = [catalogue[name] for name in ("genres", "themes", "theme_groups")]
    films = catalogue.films("description")
    return themes.suggest_theme_groups(
        Warehouse(spark, output_dir), films, *tables, n_features
    )


def cluster_films(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = segments.N_SEGMENTS,
) -> DataFrame:
    """Divide films by genres and theme groups into `main.film_segments`, described in `models.segment_means`."""
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    theme_groups = lookup_join(
        catalogue["themes"], catalogue["theme_groups"], ["theme"]
    ).select("id", "theme_group")
    labels = to_distinct_features(
        genre=select_valid_labels(catalogue["genres"], "genre"),
        theme_group=theme_groups,
    )
    features = materialize(lookup_join(labels, catalogue.films(), ["id"]), "traits")
    assignments = warehouse.materialize_table(
        segments.segment_films(features, k), "film_segments", MAIN
    )
    warehouse.materialize_table(
        segments.segment_means(assignments, features), "segment_means", MODELS
    )
    return assignments


def recommend_related_films(
    spark: SparkSession, data_dir: str, k: int = related.N_RELATED
) -> DataFrame:
    """Return the top `k` related films for each film, based on shared cast, crew, studios, genres and themes."""
    catalogue = Catalogue(spark, data_dir)
    return related.related_films(
        catalogue.films("rating"),
        related.build_film_features(catalogue, distinct=False),
        k,
    )


def resolve_people(
    spark: SparkSession,
    data_dir: str,
    max_silence: int = identities.MAX_GAP_YEARS,
    max_career_years: int = identities.MAX_CAREER_YEARS,
) -> DataFrame:
    """Assign a person to every cast and crew credit, merging spelling variants and disambiguating namesakes."""
    catalogue = Catalogue(spark, data_dir)
    credits = union_credits(catalogue["actors"], catalogue["crew"]).select(
        "id", "credit_type", "role", "name"
    )
    return identities.resolve_people(
        credits, catalogue.films("date"), max_silence, max_career_years
    )
