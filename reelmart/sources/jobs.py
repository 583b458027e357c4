"""Jobs that process the delivered files stored in the `source_files` table in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelmart.operators.joins import lookup_join
from reelmart.runtime.scratch import materialize, resolve_output_folder
from reelmart.schemas import MANIFEST, MOVIES, THEME_GROUPS, TableSpec
from reelmart.sinks.lake import write_lake
from reelmart.sinks.warehouse import QUARANTINE, Warehouse
from reelmart.sources.archives import ARCHIVE_NAME, extract_members
from reelmart.sources.csv_files import BAD_HEADER, OK, CsvFiles
from reelmart.sources.landing import list_deliveries, restore_landing
from reelmart.sources.parquet_files import detect_schema_drift
from reelmart.sources.seeds import load_latest_seed
from reelmart.sources.tables import load


def _load_deliveries(
    spark: SparkSession, data_dir: str, file_names: list[str]
) -> DataFrame:
    return list_deliveries(
        spark,
        restore_landing(load(spark, data_dir, "source_files"), file_names),
        file_names,
    )


def _load_csv_deliveries(
    spark: SparkSession, data_dir: str, *manifest: TableSpec
) -> CsvFiles:
    return CsvFiles(
        _load_deliveries(spark, data_dir, [spec.csv_name for spec in manifest]),
        manifest,
    )


def extract_archive_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the nine CSV files from every zip delivery to `extracted/`, and return the status of each."""
    archives = _load_deliveries(spark, data_dir, [ARCHIVE_NAME])
    destination = f"{resolve_output_folder(spark, output_dir)}/extracted"
    extracted = extract_members(
        archives, [spec.csv_name for spec in MANIFEST], destination
    )
    return extracted.select("file_id", "member", "status", "n_bytes", "md5")


def read_movies_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the films of all valid `movies.csv` deliveries, and list the other files in `quarantine.refused_files`."""
    files = _load_csv_deliveries(spark, data_dir, MOVIES)
    invalid_files = files.verdicts().filter(col("status") != OK)
    quarantined = Warehouse(spark, output_dir).materialize_table(
        invalid_files, "refused_files", QUARANTINE
    )
    return files.rows(MOVIES, skip=quarantined, carry=["file_id"])


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered CSV file without loading it, and link each duplicate to the earliest identical file."""
    files = _load_csv_deliveries(spark, data_dir, *MANIFEST)
    file_statuses = materialize(
        files.verdicts().join(files.digests(), "file_key"), "verdicts"
    )
    dedup_keys = ["table_name", "digest"]
    originals = file_statuses.groupBy(*dedup_keys).agg(
        F.min("file_id").alias("original")
    )
    copy_of = when(col("original") != col("file_id"), col("original"))
    return lookup_join(file_statuses, originals, dedup_keys).select(
        "file_id",
        "table_name",
        "status",
        "n_records",
        "n_bad_records",
        copy_of.alias("copy_of"),
    )


def quarantine_csv_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid records of all CSV deliveries to `accepted/`, and invalid ones to `quarantine.csv_records`."""
    files = _load_csv_deliveries(spark, data_dir, *MANIFEST)
    warehouse = Warehouse(spark, output_dir)
    quarantined = warehouse.materialize_table(
        files.bad_records(), "csv_records", QUARANTINE
    )
    bad_headers = quarantined.filter(col("reason") == BAD_HEADER)
    write_lake(
        {spec.name: files.good_rows(spec, skip=bad_headers) for spec in MANIFEST},
        f"{warehouse.root}/accepted",
    )
    return quarantined.select(
        "file_id", "record_no", "reason", "column_name", "raw_value"
    )


def parquet_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each delivered Parquet file and its table's declared schema."""
    files = _load_deliveries(spark, data_dir, [spec.parquet_name for spec in MANIFEST])
    return detect_schema_drift(files).select(
        "file_id", "table_name", "column_name", "drift"
    )


def load_theme_seed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the newest delivered theme lookup into `staged.theme_groups`."""
    seed = load_latest_seed(load(spark, data_dir, "source_files"))
    return Warehouse(spark, output_dir).materialize_table(seed, THEME_GROUPS.name)
