"""End-to-end jobs that run on the tables and source files in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.randomness import DEFAULT_SEED
from reelmart.models.catalogue import Catalogue
from reelmart.models.marts import DEFAULT_MAX_YEAR, YEAR_THEME_SCHEMA
from reelmart.operators.rows import create_literal_df
from reelmart.plans import build, ingest, layout, publish, resume
from reelmart.quality.profiles import describe_tables, row_counts
from reelmart.runtime.scratch import resolve_output_folder
from reelmart.schemas import MANIFEST
from reelmart.sinks.lake import raw_prefix
from reelmart.sinks.warehouse import RAW, Warehouse
from reelmart.sources.archives import ARCHIVE_NAME
from reelmart.sources.landing import restore_landing
from reelmart.sources.tables import load, load_tables, table_path

_TABLE_NAMES = [spec.name for spec in MANIFEST]


def _restore_archive_landing(spark: SparkSession, data_dir: str) -> str:
    return restore_landing(load(spark, data_dir, "source_files"), [ARCHIVE_NAME])


def _build_in_place(
    spark: SparkSession, data_dir: str, output_dir: str | None, **options
) -> build.BuildReport:
    with Warehouse(spark, output_dir).exclusively() as warehouse:
        for spec in MANIFEST:
            warehouse.link_table(
                spec.name, RAW, table_path(data_dir, spec.name), spec.schema
            )
        return build.build_models(
            warehouse, load(spark, data_dir, "theme_groups"), **options
        )


def ingest_archives_to_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the valid zip archives into a lake as typed Parquet, and describe the lake's columns."""
    lake_dir = resolve_output_folder(spark, output_dir)
    ingest.ingest_archives(spark, _restore_archive_landing(spark, data_dir), lake_dir)
    return describe_tables(load_tables(spark, raw_prefix(lake_dir)))


def rejected_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zip archives that ingestion would reject and the reason for each, without loading any data."""
    return ingest.find_invalid_archives(
        spark, _restore_archive_landing(spark, data_dir)
    ).select("file_id", "reason")


def catalog_lake_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discover the film catalogue's Parquet tables, register them in place, and list the registered columns."""
    return publish.list_columns(
        publish.register_lake(Warehouse(spark, output_dir), data_dir, only=_TABLE_NAMES)
    )


def publish_lake_to_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the lake's tables, fully refresh the raw layer from them, and describe its columns."""
    with Warehouse(spark, output_dir).exclusively() as warehouse:
        publish.register_lake(warehouse, data_dir, only=_TABLE_NAMES)
        return describe_tables(publish.publish(warehouse))


def load_parquet_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the raw layer directly from the source Parquet files, and describe its columns."""
    landing_dir = restore_landing(
        load(spark, data_dir, "source_files"), [spec.parquet_name for spec in MANIFEST]
    )
    return describe_tables(
        publish.load_by_name(Warehouse(spark, output_dir), landing_dir)
    )


def publish_checked_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run write-audit-publish for each raw table, and return the audit results with the published row counts."""
    warehouse = Warehouse(spark, output_dir)
    audit_results = publish.write_audit_publish(warehouse, load_tables(spark, data_dir))
    published_counts = row_counts(
        {name: warehouse.read_table(name, RAW) for name in _TABLE_NAMES}, "n_published"
    )
    return audit_results.join(published_counts, "table_name")


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_year: int = DEFAULT_MAX_YEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Register the stored tables as the raw layer, build and validate all models, and return the build summary."""
    return _build_in_place(
        spark, data_dir, output_dir, max_year=max_year, seed=seed
    ).summary()


def document_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse without checks, and return a data dictionary of its tables and columns from the catalog."""
    _build_in_place(spark, data_dir, output_dir, checks=())
    return build.build_data_dictionary(spark)


def sort_lake_by_film(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rows_per_file: int = layout.MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Rewrite the nine tables to a lake as evenly sized files sorted by film ID, and list each file's ID range."""
    lake_dir = resolve_output_folder(spark, output_dir)
    return layout.sort_lake(
        load_tables(spark, data_dir), lake_dir, max_rows_per_file
    ).drop("file_name")


def archive_to_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_year: int = DEFAULT_MAX_YEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the full pipeline on the zip archives and return the year-and-theme mart (empty if a check blocked it)."""
    root = resolve_output_folder(spark, output_dir)
    landing_dir = _restore_archive_landing(spark, data_dir)
    warehouse = Warehouse(spark, f"{root}/warehouse")
    theme_groups = load(spark, data_dir, "theme_groups")
    _, report = build.run_archive_pipeline(
        landing_dir, f"{root}/lake", warehouse, theme_groups, max_year, seed
    )
    return report.built.get(
        "movies_by_year_theme", create_literal_df(spark, [], YEAR_THEME_SCHEMA)
    )


def resumable_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build both marts. After an interruption, rerunning with the same `output_dir` skips the completed steps."""
    return resume.run_steps(
        Warehouse(spark, output_dir), resume.plan_mart_steps(Catalogue(spark, data_dir))
    )
