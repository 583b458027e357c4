"""Seeds: small, manually maintained lookup tables delivered as CSV files with an upper-case header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructField, StructType

from reelmart.schemas import THEME_GROUPS, TableSpec
from reelmart.sources.csv_files import read_csv
from reelmart.sources.landing import restore_landing


def load_seed(
    spark: SparkSession, path: str, spec: TableSpec = THEME_GROUPS
) -> DataFrame:
    """Read a seed's CSV file into its declared schema, with lower-case column names."""
    csv_schema = StructType(
        [StructField(field.name.upper(), field.dataType) for field in spec.schema]
    )
    return read_csv(spark, path, TableSpec(spec.name, csv_schema)).toDF(*spec.columns)


def load_latest_seed(
    source_files: DataFrame, spec: TableSpec = THEME_GROUPS
) -> DataFrame:
    """Load a seed from its latest delivery (highest file id). Return an empty DataFrame if there is none."""
    latest_file = (
        source_files.filter(col("file_name") == spec.csv_name)
        .orderBy(desc("file_id"))
        .limit(1)
    )
    return load_seed(
        source_files.sparkSession, restore_landing(latest_file, [spec.csv_name]), spec
    )
