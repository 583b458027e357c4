"""Ingest zipped or plain CSV files into the lake as strictly typed Parquet, parsing each record once."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    sort_array,
    substring_index,
    when,
)

from reelmart.operators.rows import union_all
from reelmart.runtime.scratch import new_scratch_path, scratch_scope
from reelmart.schemas import MANIFEST, TableSpec
from reelmart.sinks.lake import LockedLake, hold_lake, report_path, write_parquet
from reelmart.sources.archives import (
    ARCHIVE_NAME,
    EXTRACTED,
    UNREADABLE,
    extract_members,
)
from reelmart.sources.csv_files import OK, CsvFiles, StagedRecords
from reelmart.sources.landing import list_deliveries
from reelmart.sources.listing import list_files

log = logging.getLogger(__name__)


class InvalidExportError(ValueError):
    """Raised when an export is missing or invalid and cannot replace the lake's tables."""


@dataclass(frozen=True)
class IngestReport:
    """Row counts written per table, and the rejected archives (`delivery`, `file_id`, `reason`)."""

    row_counts: dict[str, int]
    rejected: DataFrame


def find_invalid_archives(
    spark: SparkSession, landing_dir: str, manifest: Sequence[TableSpec] = MANIFEST
) -> DataFrame:
    """Return the invalid archives in `landing_dir` with their rejection `reason`, without loading any data.

    An archive is one consistent export, so it is accepted or rejected as a whole. It is invalid if it is unreadable or
    if a member file is missing or invalid.
    """
    return _summarize_archive_errors(*_extract_archives(spark, landing_dir, manifest))


def ingest_archives(
    spark: SparkSession,
    landing_dir: str,
    lake: str | LockedLake,
    manifest: Sequence[TableSpec] = MANIFEST,
) -> IngestReport:
    """Overwrite the lake's tables with the records of all valid archives, and report the rest in `rejected_archives`.

    If no archive is valid, a new lake gets empty tables, while a populated lake is left unchanged and
    `InvalidExportError` is raised.
    """
    with hold_lake(spark, lake) as locked_lake, scratch_scope(spark):
        members, files = _extract_archives(spark, landing_dir, manifest)
        staged = files.stage()
        rejected_path = report_path(locked_lake.root, "rejected_archives")
        archive_errors = _summarize_archive_errors(members, staged)
        if n_rejected := write_parquet(archive_errors, rejected_path):
            log.warning("rejected %d archives; see %s", n_rejected, rejected_path)
        rejected = spark.read.schema(archive_errors.schema).parquet(rejected_path)

        has_rows = any(locked_lake.row_counts.get(spec.name) for spec in manifest)
        if has_rows and files.files.join(rejected, "delivery", "left_anti").isEmpty():
            raise InvalidExportError(
                f"{landing_dir} holds no sound archive, so {locked_lake.root} is left as it was"
            )
        rejected_files = files.files.join(rejected, "delivery", "left_semi")
        return IngestReport(locked_lake.write(staged.tables(rejected_files)), rejected)


def ingest_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    lake: str | LockedLake,
    manifest: Sequence[TableSpec] = MANIFEST,
) -> dict[str, int]:
    """Overwrite the lake's tables with a full export, and return the number of rows written per table.

    Each `<table>.csv` in `csv_dir` is a file or a directory of part files. The load fails fast and leaves the lake
    unchanged. Files are re-read only on failure, to report the cause in an `InvalidExportError`.
    """
    with hold_lake(spark, lake) as locked_lake, scratch_scope(spark):
        csv_name = substring_index("delivery", "/", 1)
        matching_files = list_files(spark, csv_dir).filter(
            csv_name.isin([spec.csv_name for spec in manifest])
        )
        files = CsvFiles(
            matching_files.withColumn("table_name", substring_index(csv_name, ".", 1)),
            manifest,
        )
        if files.absent_tables:
            raise InvalidExportError(
                f"{csv_dir} has no CSV file for {', '.join(files.absent_tables)}"
            )
        try:
            return locked_lake.write({spec.name: files.rows(spec) for spec in manifest})
        except (PySparkException, Py4JJavaError) as error:
            if (
                invalid_file := files.verdicts()
                .filter(col("status") != OK)
                .orderBy("delivery")
                .first()
            ):
                raise InvalidExportError(
                    f"{invalid_file.path} is invalid: {invalid_file.status}"
                ) from error
            raise


def _extract_archives(
    spark: SparkSession, landing_dir: str, manifest: Sequence[TableSpec]
) -> tuple[DataFrame, CsvFiles]:
    archives = list_deliveries(spark, landing_dir, [ARCHIVE_NAME])
    members = extract_members(
        archives,
        [spec.csv_name for spec in manifest],
        new_scratch_path(spark, "extracted"),
    )
    table_name = substring_index("member", ".", 1).alias("table_name")
    extracted = members.filter(col("status") == EXTRACTED)
    return members, CsvFiles(
        extracted.select(
            "delivery", "file_id", "member", "path", "n_bytes", table_name
        ),
        manifest,
    )


def _summarize_archive_errors(
    members: DataFrame, files: CsvFiles | StagedRecords
) -> DataFrame:
    errors = union_all(
        [
            members.filter(col("status") != EXTRACTED),
            files.verdicts().filter(col("status") != OK),
        ]
    )
    message = when(col("status") == UNREADABLE, UNREADABLE).otherwise(
        concat_ws(": ", "member", "status")
    )
    distinct_messages = sort_array(collect_set(message))
    return errors.groupBy("delivery", "file_id").agg(
        array_join(distinct_messages, "; ").alias("reason")
    )
