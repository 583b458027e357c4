"""Validate CSV files and cast their records to the declared schemas.

The dialect is UTF-8 and comma-delimited, with LF or CRLF line endings and a header row. Double-quoted fields may
contain commas and line breaks, and quotes are escaped by doubling. A file is valid if its header exactly matches the
declared column names, every record has that many fields, and every value fits its type (see
`reelmart.functions.casts`).
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from reelmart.functions.casts import is_bad_value, parse_value, strict_cast
from reelmart.functions.sql_text import identifier, literal, literals
from reelmart.operators.joins import MaterializedLookup, lookup_join
from reelmart.operators.rows import union_all
from reelmart.runtime.scratch import materialize, materialize_measured
from reelmart.schemas import MANIFEST, TableSpec
from reelmart.sources import csv_blocks
from reelmart.sources.listing import list_files, estimate_read_cost, repartition_by_cost

OK = "ok"
BAD_HEADER = "bad_header"
BAD_RECORDS = "bad_records"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

_IS_HEADER = "(block_start = 0 AND position = 0)"


class CsvFiles:
    """A set of CSV files, each belonging to a table in the manifest.

    `files_df` is a file listing with at least `path`, `n_bytes` and `table_name`. The listing is materialized with a
    `file_key`, and every method re-reads the files. Files are filtered on the listing, so records are never shuffled.
    """

    def __init__(
        self,
        files_df: DataFrame,
        manifest: Sequence[TableSpec] = MANIFEST,
        block_bytes: int = csv_blocks.DEFAULT_BLOCK_BYTES,
    ):
        self._manifest = manifest
        costs = {
            f"cost_{s.name}": F.sum(
                when(col("table_name") == s.name, estimate_read_cost())
            )
            for s in manifest
        }
        keyed_df = files_df.withColumn("file_key", monotonically_increasing_id())
        self.files, metrics = materialize_measured(
            keyed_df, "csv-files", largest=F.max("n_bytes"), **costs
        )
        self._costs = {
            spec.name: metrics[f"cost_{spec.name}"] or 0 for spec in manifest
        }

        n_fields = F.expr(self._by_table(lambda spec: str(len(spec.columns))))
        blocks_df = csv_blocks.split_into_blocks(
            self.files.withColumn("n_fields", n_fields), block_bytes
        )
        if (metrics["largest"] or 0) > block_bytes:
            self._blocks = materialize(
                csv_blocks.with_quote_state(self._spread(blocks_df)), "csv-blocks"
            )
        else:
            self._blocks = blocks_df.withColumn("starts_in_quotes", lit(False))

    @property
    def absent_tables(self) -> list[str]:
        """Names of the manifest tables that have no files in this set."""
        return [name for name, cost in self._costs.items() if not cost]

    def verdicts(self) -> DataFrame:
        """Return each file with its validation `status` and, if its header is valid, `n_records` and `n_bad_records`."""
        return _compute_file_statuses(self.files, self._judged_records())

    def stage(self) -> "StagedRecords":
        """Parse, validate, cast and materialize all records in one pass, for loads that depend on validation results."""
        cast_exprs = {
            name: f"if(table_name IN ({literals(tables)}) AND NOT is_bad, {parse_value(expr, dtype)}, NULL) AS {name}"
            for (name, expr, dtype), tables in _tables_by_field(self._manifest).items()
        }
        metadata_exprs = [
            "file_key",
            "table_name",
            f"{_IS_HEADER} AS is_header",
            "is_good_header",
            "is_bad",
        ]
        records_df = materialize(
            self._judged_records().selectExpr(*metadata_exprs, *cast_exprs.values()),
            "records",
        )
        return StagedRecords(self.files, records_df, self._manifest)

    def bad_records(self) -> DataFrame:
        """Return one row per bad record, or a single row for a file with a bad header, with the file's listing columns.

        `record_no` starts at 0 for the header. A `bad_value` row reports the first invalid `column_name` and its
        `raw_value`. `fields` preserves the full record for repair. After an unterminated quote, the rest of the file is
        one record with no fields, and `unsplit` holds its `byte_start`, `byte_end` and `beginning`.
        """
        # A single pass yields both the bad records and the per-block record counts needed to number them.
        bad_record = when(col("is_bad"), struct("position", "fields", "unsplit"))
        grouped = self._judged_records().groupBy(
            "file_key", "block_start", bad_record.alias("finding")
        )
        summary_df = materialize(
            grouped.agg(count("*").alias("n"), bool_or("is_good_header").alias("good"))
        )

        valid_header_df = summary_df.filter("good").select("file_key")
        record_offset = F.sum("n").over(
            Window.partitionBy("file_key").orderBy("block_start")
        ) - col("n")
        blocks_df = (
            summary_df.groupBy("file_key", "block_start")
            .agg(F.sum("n").alias("n"))
            .select("file_key", "block_start", record_offset.alias("n_earlier"))
            .join(self.files.join(valid_header_df, "file_key", "left_semi"), "file_key")
        )
        bad_records_df = summary_df.filter(col("finding").isNotNull()).select(
            "file_key", "block_start", "finding.*"
        )
        errors_df = (
            lookup_join(bad_records_df, blocks_df, ["file_key", "block_start"])
            .withColumn("fault", F.expr(self._by_table(_record_error_sql)))
            .select(
                *self.files.columns,
                (col("n_earlier") + col("position")).alias("record_no"),
                "fault.*",
                transform("fields", make_valid_utf8).alias("fields"),
                "unsplit",
            )
        )
        bad_header_df = self.files.join(valid_header_df, "file_key", "left_anti")
        return union_all(
            [
                errors_df,
                bad_header_df.withColumns(
                    {"record_no": lit(0), "reason": lit(BAD_HEADER)}
                ),
            ]
        )

    def rows(
        self, spec: TableSpec, skip: DataFrame | None = None, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return a table's records cast to its schema, preceded by the `carry` columns from the file listing.

        `skip` lists the files to exclude, by `file_key`. Invalid data in any other file fails the scan.
        """
        has_valid_structure = f"if({_IS_HEADER}, {_header_matches_sql(spec)}, size(fields) = {len(spec.columns)})"
        error_prefix = literal(
            f"{spec.csv_name} needs the fields {spec.columns} but has "
        )
        # Apply the check as a filter so that column pruning cannot remove it.
        validation_filter = f"if({has_valid_structure}, true, raise_error({error_prefix} || to_json(fields)))"
        return _cast_records(
            self._records(spec, skip, carry).filter(validation_filter), spec, carry
        )

    def good_rows(self, spec: TableSpec, skip: DataFrame) -> DataFrame:
        """Like `rows`, but drop bad records instead of failing. `skip` must include all files with a bad header."""
        return _cast_records(
            self._records(spec, skip, ["n_fields"]).filter(
                f"NOT {_is_bad_record_sql([spec])}"
            ),
            spec,
            (),
        )

    def digests(self) -> DataFrame:
        """Return a content `digest` per `file_key`. Digests computed with different block sizes are not comparable."""
        return csv_blocks.compute_file_digests(self._spread(self._blocks))

    def _spread(self, blocks_df: DataFrame) -> DataFrame:
        return repartition_by_cost(blocks_df, sum(self._costs.values()))

    def _records(
        self, spec: TableSpec, skip: DataFrame | None, carry: Sequence[str]
    ) -> DataFrame:
        blocks_df = self._blocks.filter(col("table_name") == spec.name)
        if skip is not None:
            blocks_df = blocks_df.join(skip.select("file_key"), "file_key", "left_anti")
        return csv_blocks.scan_blocks(
            repartition_by_cost(blocks_df, self._costs[spec.name]), carry
        )

    def _judged_records(self) -> DataFrame:
        blocks_df = self._spread(self._blocks).sortWithinPartitions("table_name")
        records_df = csv_blocks.scan_blocks(
            blocks_df, ["file_key", "table_name", "n_fields"]
        )
        return records_df.selectExpr(
            "*",
            f"{_IS_HEADER} AND {self._by_table(_header_matches_sql)} AS is_good_header",
            f"NOT {_IS_HEADER} AND {_is_bad_record_sql(self._manifest)} AS is_bad",
        )

    def _by_table(self, build_expr: Callable[[TableSpec], str]) -> str:
        cases = " ".join(
            f"WHEN {literal(spec.name)} THEN {build_expr(spec)}"
            for spec in self._manifest
        )
        return f"CASE table_name {cases} END"


@dataclass(frozen=True)
class StagedRecords:
    """Materialized, typed `records` from all `files`. Tables with the same type at a field position share a column."""

    files: DataFrame
    records: DataFrame
    manifest: Sequence[TableSpec]

    def verdicts(self) -> DataFrame:
        """Return the same file statuses as `CsvFiles.verdicts`, using the materialized validation flags."""
        return _compute_file_statuses(self.files, self.records)

    def tables(self, skip: DataFrame) -> dict[str, DataFrame]:
        """Return a DataFrame per table, excluding the files in `skip`, which must include all invalid files."""
        data_df = self.records.filter(~col("is_header"))
        data_df = data_df.join(
            MaterializedLookup(skip.select("file_key")).rows, "file_key", "left_anti"
        )
        return {
            spec.name: data_df.filter(col("table_name") == spec.name)
            .select(*_positional_column_names(spec))
            .toDF(*spec.columns)
            for spec in self.manifest
        }


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    block_bytes: int = csv_blocks.DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Read a CSV file or folder using a table's declared schema. Any invalid data fails the scan."""
    files_df = list_files(spark, path).withColumn("table_name", lit(spec.name))
    return CsvFiles(files_df, [spec], block_bytes).rows(spec)


def cast_to_schema(
    df: DataFrame, schema: StructType, carry: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to the declared types, failing on mismatched column names or any lossy cast.

    The `carry` columns come first and are passed through unchanged.
    """
    if df.columns != [*carry, *schema.names]:
        raise ValueError(
            f"expected the columns {[*carry, *schema.names]} but got {df.columns}"
        )
    return df.selectExpr(
        *map(identifier, carry),
        *[strict_cast(identifier(field.name), field) for field in schema],
    )


def _compute_file_statuses(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    totals_df = records_df.groupBy("file_key").agg(
        bool_or("is_good_header").alias("has_header"),
        (count("*") - 1).alias("n_records"),
        count_if("is_bad").alias("n_bad_records"),
    )
    n_bad = col("n_bad_records")
    status = when(n_bad.isNull(), BAD_HEADER).when(n_bad > 0, BAD_RECORDS).otherwise(OK)
    file_stats_df = files_df.join(totals_df.filter("has_header"), "file_key", "left")
    return file_stats_df.select(
        *files_df.columns, status.alias("status"), "n_records", "n_bad_records"
    )


def _positional_column_names(spec: TableSpec) -> list[str]:
    return [
        f"{field.dataType.typeName()}_{index}"
        for index, field in enumerate(spec.schema)
    ]


def _tables_by_field(
    manifest: Sequence[TableSpec],
) -> dict[tuple[str, str, DataType], list[str]]:
    """Map each (positional column name, field expression, data type) to the tables that share it."""
    tables = defaultdict(list)
    for spec in manifest:
        for name, expr, field in zip(
            _positional_column_names(spec), _field_expressions(spec), spec.schema
        ):
            tables[name, expr, field.dataType].append(spec.name)
    return tables


def _field_expressions(spec: TableSpec) -> list[str]:
    return [f"get(fields, {index})" for index in range(len(spec.columns))]


def _cast_records(
    records_df: DataFrame, spec: TableSpec, carry: Sequence[str]
) -> DataFrame:
    raw_df = records_df.filter(f"NOT {_IS_HEADER}").selectExpr(
        *map(identifier, carry), *_field_expressions(spec)
    )
    return cast_to_schema(raw_df.toDF(*carry, *spec.columns), spec.schema, carry)


def _header_matches_sql(spec: TableSpec) -> str:
    return f"fields = array({literals(spec.columns)})"


def _is_bad_record_sql(manifest: Sequence[TableSpec]) -> str:
    """Build a SQL predicate that matches bad records from any table in the manifest.

    Tables with the same type at a field position share one check. A check per column would make the generated method
    too large for the JVM to compile.
    """
    checks = [
        f"({len(tables) == len(manifest) or f'table_name IN ({literals(tables)})'} AND {is_bad_value(expr, dtype)})"
        for (_, expr, dtype), tables in _tables_by_field(manifest).items()
        if not isinstance(dtype, StringType)
    ]
    string_check = is_bad_value("concat_ws(',', fields)", StringType())
    return f"({' OR '.join(['size(fields) != n_fields', string_check, *checks])})"


def _record_error_sql(spec: TableSpec) -> str:
    """Build a SQL expression that describes why a record failed validation."""
    field_count_error = _error_struct_sql(FIELD_COUNT, "string(NULL)", "string(NULL)")
    return f"if(size(fields) = {len(spec.columns)}, {_first_bad_value_sql(_field_expressions(spec), spec.schema)}, {field_count_error})"


def _first_bad_value_sql(field_exprs: Sequence[str], schema: StructType) -> str:
    cases = " ".join(
        f"WHEN {is_bad_value(expr, field.dataType)} "
        f"THEN {_error_struct_sql(BAD_VALUE, literal(field.name), f'make_valid_utf8({expr})')}"
        for expr, field in zip(field_exprs, schema)
    )
    return f"CASE {cases} END"


def _error_struct_sql(reason: str, column_name: str, raw_value: str) -> str:
    return f"struct({literal(reason)} AS reason, {column_name} AS column_name, {raw_value} AS raw_value)"
