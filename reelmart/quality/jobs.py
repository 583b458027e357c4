"""Jobs that check and audit the tables in `data_dir`."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reelmart.functions.sql_text import identifier
from reelmart.models import marts, staging
from reelmart.models.catalogue import Catalogue
from reelmart.operators.keys import count_by_key
from reelmart.operators.rows import (
    drop_nulls,
    create_literal_df,
    union_all,
    union_with_source_label,
)
from reelmart.quality import integrity, merging, profiles, repairs
from reelmart.quality.checks import not_null, run_checks
from reelmart.quality.suite import ALL_CHECKS
from reelmart.runtime.parallel import run_concurrently
from reelmart.runtime.scratch import materialize, scratch_scope
from reelmart.schemas import CHILD_TABLES, LABEL_COLUMNS
from reelmart.sinks.warehouse import AUDIT, MAIN, MERGED, QUARANTINE, STAGED, Warehouse
from reelmart.sources.seeds import load_latest_seed
from reelmart.sources.tables import load, load_tables


def quality_check_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all declared checks on the raw tables and the models' rows, and store the report as `audit.check_report`."""
    catalogue = Catalogue(spark, data_dir)
    tables = {
        **load_tables(spark, data_dir),
        "stg_movies": catalogue.films(),
        "stg_themes": staging.stg_themes(catalogue["themes"]),
        "stg_theme_singles": catalogue.theme_singles(),
        "movies_by_year_theme": catalogue.year_theme_mart(),
    }
    report = run_checks(tables, ALL_CHECKS).coalesce(1)
    return Warehouse(spark, output_dir).materialize_table(report, "check_report", AUDIT)


def null_id_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each table's rows with a null film id to `quarantine.<table>_null_ids`, and return their second column."""
    warehouse = Warehouse(spark, output_dir)
    tables = load_tables(spark, data_dir)

    def quarantine_null_ids(name: str) -> tuple[str, DataFrame]:
        failures = warehouse.materialize_table(
            not_null(tables[name], "id"), f"{name}_null_ids", QUARANTINE
        )
        return name, failures.select(col(failures.columns[1]).alias("detail"))

    return union_with_source_label(
        dict(run_concurrently(spark, quarantine_null_ids, tables))
    )


def dedupe_child_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate each child table into `staged.<table>`, and report the row counts before and after."""
    warehouse = Warehouse(spark, output_dir)
    tables = load_tables(spark, data_dir, CHILD_TABLES)

    def dedupe_table(name: str) -> tuple[str, int, int, int]:
        # Collect metrics during the write, so each table is shuffled only once.
        observation = Observation()
        copies = col("copies")
        counts_df = count_by_key(tables[name], tables[name].columns, "copies")
        observed_df = counts_df.observe(
            observation, F.sum(copies), count(when(copies > 1, 1)), F.max(copies)
        )
        warehouse.materialize_table(observed_df.drop("copies"), name, STAGED)
        return name, *[metric or 0 for metric in observation.get.values()]

    schema = "table_name string, n_rows bigint, n_repeated bigint, max_copies bigint"
    report = create_literal_df(
        spark, run_concurrently(spark, dedupe_table, tables), schema
    )
    deduped_counts = profiles.row_counts(
        {name: warehouse.read_table(name, STAGED) for name in tables}, "n_kept"
    )
    return report.join(deduped_counts, "table_name").select(
        "table_name", "n_rows", "n_kept", "n_repeated", "max_copies"
    )


def reused_film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate film ids, distinguishing exact duplicates from conflicting records."""
    return integrity.find_duplicate_ids(load(spark, data_dir, "movies"))


def repeated_release_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the (id, country, date, type) keys shared by more than one release."""
    return integrity.find_duplicate_release_keys(load(spark, data_dir, "releases"))


def foreign_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every child table's ids against the films, and count the rows orphaned by staging."""
    return integrity.build_foreign_key_report(
        load(spark, data_dir, "movies"), load_tables(spark, data_dir, CHILD_TABLES)
    )


def mart_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_year: int = marts.DEFAULT_MAX_YEAR,
) -> DataFrame:
    """Rebuild both marts and reconcile them with the raw films by year. Raises on any mismatch."""
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    mart_dfs = {
        "movies_by_year": marts.movies_by_year(catalogue.films("date", "minute")),
        "movies_by_year_theme": catalogue.year_theme_mart(max_year),
    }
    year_mart, year_theme_mart = run_concurrently(
        spark,
        lambda name: warehouse.materialize_table(mart_dfs[name], name, MAIN),
        mart_dfs,
    )
    return integrity.reconcile_marts(
        catalogue["movies"], year_mart, year_theme_mart, max_year
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the nine catalogue tables."""
    return profiles.row_counts(load_tables(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for missing values, cardinality and skew."""
    return profiles.profile_columns(load_tables(spark, data_dir))


def hot_film_ids(
    spark: SparkSession, data_dir: str, one_in: int = profiles.HOT_ID_ONE_IN
) -> DataFrame:
    """Find the film ids that are hot keys in a raw table, such as an exporter's fallback id."""
    return profiles.find_hot_ids(load_tables(spark, data_dir), one_in)


def unmapped_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the themes that fall into the default group, and suggest a group where only the spelling differs."""
    return repairs.find_unmapped_themes(
        load(spark, data_dir, "themes"), load(spark, data_dir, "theme_groups")
    )


def suggest_lookup_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a group for each unmapped theme, based on the mapped themes of the same films."""
    catalogue = Catalogue(spark, data_dir)
    film_themes = staging.join_distinct_labels(
        catalogue.films(), catalogue["themes"], "theme"
    )
    return repairs.suggest_theme_mappings(film_themes, catalogue["theme_groups"])


def lookup_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many films each theme group would gain and lose under the latest lookup revision."""
    catalogue = Catalogue(spark, data_dir)
    revised_lookup = materialize(
        load_latest_seed(catalogue["source_files"]), "revision"
    )
    return repairs.compare_lookup_revisions(
        catalogue["themes"], catalogue["theme_groups"], revised_lookup
    )


def duplicate_film_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate films with different ids by matching on title and year."""
    return repairs.find_duplicate_film_candidates(
        Catalogue(spark, data_dir).films("name", "date")
    )


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of cast and crew names to their canonical spelling."""
    names = union_all(
        load(spark, data_dir, table).select("name") for table in ("actors", "crew")
    )
    return repairs.find_spelling_variants(names, "name")


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variants of genres, countries and other labels, which split mart rows, to their canonical spelling."""
    labels = {
        table: load(spark, data_dir, table).select(*columns)
        for table, columns in LABEL_COLUMNS.items()
    }
    unpivoted_df = profiles.unpivot_column_metrics(
        labels, lambda field: f"{identifier(field.name)} AS label"
    )
    return repairs.find_spelling_variants(
        unpivoted_df, "label", within=["table_name", "column_name"]
    )


def runtime_outliers(
    spark: SparkSession, data_dir: str, fence: float = repairs.OUTER_FENCE
) -> DataFrame:
    """Flag films whose runtime is an outlier for their year and would distort the mean."""
    return repairs.find_runtime_outliers(
        Catalogue(spark, data_dir).films("date", "minute"), fence
    )


def suggest_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a year from release dates for films excluded from the marts only because their year is missing."""
    return repairs.infer_release_years(
        load(spark, data_dir, "movies"), load(spark, data_dir, "releases")
    )


def merge_duplicate_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate films into the `merged` layer, and count each surviving film's child rows."""
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with scratch_scope(spark):
        films = materialize(
            drop_nulls(staging.stg_movies(catalogue["movies"]), ["id"]), "films"
        )
        id_mapping = merging.resolve_surviving_ids(films, catalogue["actors"])
        child_tables = load_tables(spark, data_dir, CHILD_TABLES)
        merged_tables = warehouse.replace_all(
            merging.merge_tables(films, child_tables, id_mapping), MERGED
        )
    counts = count_by_key(
        union_all(merged_tables[name].select("id") for name in child_tables),
        ["id"],
        "n_child_rows",
    )
    return (
        merged_tables["movies"].join(counts, "id", "left").fillna({"n_child_rows": 0})
    )
