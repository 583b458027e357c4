"""Read and inspect delivered Parquet files, whose columns vary in case, order, presence and numeric width."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_union,
    coalesce,
    col,
    flatten,
    inline,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelmart.runtime.files import open_input_file
from reelmart.runtime.scratch import materialize_measured
from reelmart.schemas import MANIFEST, TableSpec
from reelmart.sources.landing import delivery_glob
from reelmart.sources.listing import OPEN_COST, repartition_by_cost

_FILE_COLUMNS_TYPE = pa.list_(pa.struct({"name": pa.string(), "type": pa.string()}))


def read_landed_table(spark: SparkSession, landing: str, spec: TableSpec) -> DataFrame:
    """Read all landed `<table>.parquet` files with the declared schema. The result is empty if there are none.

    Spark resolves an explicit schema per file: names match regardless of case and order, missing columns are null,
    extra columns are ignored and narrower numeric types are widened.
    """
    if spark.conf.get("spark.sql.caseSensitive").lower() == "true":
        raise RuntimeError(
            "loading by name needs spark.sql.caseSensitive=false, or columns would silently be null"
        )
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": delivery_glob(spec.parquet_name),
    }
    return spark.read.schema(spec.schema).options(**options).parquet(landing)


def with_file_columns(files: DataFrame) -> DataFrame:
    """Add each listed file's `columns` (name, type). Only the footers are read."""
    listing, metrics = materialize_measured(files, "parquet-files")
    schema = listing.withColumn(
        "columns", lit(None).cast(from_arrow_type(_FILE_COLUMNS_TYPE))
    ).schema
    return repartition_by_cost(listing, metrics["n_rows"] * OPEN_COST).mapInArrow(
        _read_footers, schema
    )


def detect_schema_drift(
    files: DataFrame, manifest: Sequence[TableSpec] = MANIFEST
) -> DataFrame:
    """Return one row per file, `column_name` and `drift`: `missing`, `extra`, or a `case` or `type` mismatch."""
    declared = coalesce(
        *[
            when(col("table_name") == spec.name, _declared_types(spec))
            for spec in manifest
        ]
    )

    def build_finding(name: Column, drift: Column) -> Column:
        return struct(name.alias("column_name"), drift.alias("drift"))

    def detect_column_drift(column: Column) -> Column:
        name = lower(column["name"])
        expected_type = try_element_at("declared", name)
        drift_kinds = [
            when(expected_type.isNull(), "extra").when(column["name"] != name, "case"),
            when(column["type"] != expected_type, "type"),
        ]
        return transform(
            array_compact(array(*drift_kinds)), lambda drift: build_finding(name, drift)
        )

    missing = array_except(
        map_keys("declared"), transform("columns", lambda column: lower(column["name"]))
    )
    findings = array_union(
        flatten(transform("columns", detect_column_drift)),
        transform(missing, lambda name: build_finding(name, lit("missing"))),
    )
    return (
        with_file_columns(files)
        .withColumn("declared", declared)
        .select(*files.columns, inline(findings))
    )


def _declared_types(spec: TableSpec) -> Column:
    return map_from_arrays(
        lit(spec.columns), lit([field.dataType.simpleString() for field in spec.schema])
    )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schemas = []
        for path in batch["path"].to_pylist():
            with open_input_file(path) as file:
                schemas.append(
                    [
                        {"name": field.name, "type": _spark_type_name(field.type)}
                        for field in pq.read_schema(file)
                    ]
                )
        yield batch.append_column("columns", pa.array(schemas, _FILE_COLUMNS_TYPE))


def _spark_type_name(arrow_type: pa.DataType) -> str:
    """Return the Spark name of an Arrow type, so that all Arrow string variants normalize to `string`."""
    try:
        return from_arrow_type(arrow_type).simpleString()
    except PySparkTypeError:
        return "string" if pa.types.is_string_view(arrow_type) else str(arrow_type)
