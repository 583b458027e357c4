"""Streaming jobs that validate incoming data, load what is valid and quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelmart.operators.joins import lookup_join
from reelmart.operators.rows import drop_nulls, union_all
from reelmart.quality.checks import not_null
from reelmart.runtime.parallel import run_concurrently
from reelmart.runtime.scratch import materialize, new_scratch_path
from reelmart.schemas import ACTORS, RELEASES, TableSpec
from reelmart.sinks.incremental import (
    AppendTable,
    KeyedTable,
    update_running_totals,
    open_append_table,
    open_keyed_table,
)
from reelmart.sources.csv_files import BAD_HEADER, OK, CsvFiles
from reelmart.sources.landing import list_deliveries
from reelmart.streaming.feeds import create_foreach_batch_writer, deduplicate_stream


def _append_all(
    batch_id: int, rows_by_table: dict[AppendTable, DataFrame]
) -> list[DataFrame]:
    spark = next(iter(rows_by_table.values())).sparkSession
    return run_concurrently(
        spark, lambda table: table.append(rows_by_table[table], batch_id), rows_by_table
    )


class CsvIngest:
    """Ingest CSV files into a table as they land. Byte-identical files are deduplicated and loaded once.

    Invalid files are recorded in `quarantine` and do not stop the stream. Spark's file source triggers a batch for an
    empty file but emits no row for it, so each batch also scans the `landing` folder for empty files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, landing: str, spec: TableSpec = RELEASES
    ):
        self.folder = folder
        self._landing = landing
        self._spec = spec
        self._rows = open_append_table(
            spark, folder, f"ingested_{spec.name}", spec.schema
        )
        self._loaded = AppendTable(
            spark, f"{folder}/loaded_files", "digest string, path string"
        )
        quarantine_schema = "path string, status string, n_bad_records bigint"
        self.quarantine = open_append_table(
            spark, folder, f"refused_{spec.name}_files", quarantine_schema
        )

    def writers(self, deliveries: DataFrame) -> list[DataStreamWriter]:
        """Return the writers for `deliveries`, a stream of landed files as returned by `stream_landed_files`."""
        return [
            create_foreach_batch_writer(
                deliveries, f"{self.folder}/checkpoint", self._load
            )
        ]

    def read(self) -> DataFrame:
        return self._rows.read()

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        files = CsvFiles(
            batch.withColumn("table_name", lit(self._spec.name)), [self._spec]
        )
        statuses = materialize(
            files.verdicts().join(files.digests(), "file_key"), "verdicts"
        )
        # Deduplicate against earlier batches only, so a replayed batch selects the same files again.
        valid = (
            statuses.filter(col("status") == OK)
            .groupBy("digest")
            .agg(F.min("path").alias("path"))
        )
        new_files = self._loaded.append(
            valid.join(self._loaded.read(before=batch_id), "digest", "left_anti"),
            batch_id,
        )
        rows = files.rows(
            self._spec, skip=statuses.join(new_files, "path", "left_anti")
        )
        empty = list_deliveries(
            batch.sparkSession, self._landing, [self._spec.csv_name]
        ).filter(col("n_bytes") == 0)
        new_empty = empty.join(
            self.quarantine.read(before=batch_id), "path", "left_anti"
        )
        rejected = union_all(
            [
                statuses.filter(col("status") != OK),
                new_empty.withColumn("status", lit(BAD_HEADER)),
            ]
        )
        _append_all(batch_id, {self._rows: rows, self.quarantine: rejected})


class DistinctCredits:
    """Stage deduplicated cast credits, however late a duplicate arrives. Rows with a null id are quarantined."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._credits = open_append_table(
            spark, folder, "distinct_credits", ACTORS.schema
        )
        self.quarantine = open_append_table(
            spark, folder, "credits_without_film", ACTORS.schema
        )

    def writers(self, actors: DataFrame) -> list[DataStreamWriter]:
        return [
            create_foreach_batch_writer(
                deduplicate_stream(drop_nulls(actors, ["id"])),
                f"{self.folder}/checkpoint",
                self._credits.append,
            ),
            create_foreach_batch_writer(
                not_null(actors, "id"),
                f"{self.folder}/quarantine_checkpoint",
                self.quarantine.append,
            ),
        ]

    def read(self) -> DataFrame:
        return self._credits.read()


class ReleaseChecks:
    """Validate releases against the film table and route them to `accepted` or `quarantine`.

    Running counts are kept by country and verdict.
    """

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        self.folder = folder
        # Build the id-to-year lookup once rather than per batch. The year is null if staging drops the id.
        year = when(count("*") == 1, F.max("date")).alias("film_year")
        film_years = (
            drop_nulls(movies, ["id"]).groupBy("id").agg(year, lit(True).alias("known"))
        )
        self._films = KeyedTable(
            spark, new_scratch_path(spark, "film-years"), film_years.schema, ["id"]
        )
        self._films.load(film_years)
        counts_schema = "country string, verdict string, n_rows bigint"
        self._counts = open_keyed_table(
            spark,
            folder,
            "release_verdicts",
            counts_schema,
            ["country", "verdict"],
            n_parts=1,
        )
        self.accepted = open_append_table(
            spark, folder, "accepted_releases", RELEASES.schema
        )
        quarantine_schema = StructType([*RELEASES.schema]).add("verdict", "string")
        self.quarantine = open_append_table(
            spark, folder, "refused_releases", quarantine_schema
        )

    def writers(self, releases: DataFrame) -> list[DataStreamWriter]:
        return [
            create_foreach_batch_writer(
                releases, f"{self.folder}/checkpoint", self._check
            )
        ]

    def read(self) -> DataFrame:
        return self._counts.read()

    def _check(self, releases: DataFrame, batch_id: int) -> None:
        verdict = (
            when(isnull("id"), "null_id")
            .when(isnull("known"), "unknown_film")
            .when(isnull("film_year"), "dropped_film")
            .when(isnull("date"), "no_date")
            .when(F.year("date") < col("film_year"), "too_early")
            .otherwise(OK)
        )
        with_years = lookup_join(
            releases, self._films.read_around(releases), ["id"], "left"
        )
        checked = materialize(with_years.withColumn("verdict", verdict), "verdicts")
        is_valid = col("verdict") == OK
        _append_all(
            batch_id,
            {
                self.accepted: checked.filter(is_valid),
                self.quarantine: checked.filter(~is_valid),
            },
        )
        update_running_totals(
            self._counts,
            checked.select("country", "verdict", lit(1).alias("n_rows")),
            batch_id,
        )
