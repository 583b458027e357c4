"""Read tables from a folder of `<table>.parquet` files or folders, such as the lake's raw prefix."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelmart.schemas import MANIFEST, TABLES, TableSpec


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(TABLES[name].schema).parquet(table_path(folder, name))


def load_tables(
    spark: SparkSession, folder: str, manifest: Iterable[TableSpec] = MANIFEST
) -> dict[str, DataFrame]:
    """Read every table in a manifest, keyed by table name."""
    return {
        spec.name: spark.read.schema(spec.schema).parquet(table_path(folder, spec.name))
        for spec in manifest
    }
