"""Backfills that run each streaming job over all of its stored input in `data_dir`, in a few micro-batches.

An interrupted backfill resumes when it is rerun with the same `output_dir`.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmart.operators.rows import union_all
from reelmart.runtime.scratch import resolve_output_folder
from reelmart.schemas import RELEASES
from reelmart.sources.landing import restore_landing
from reelmart.sources.tables import load
from reelmart.streaming.edits import EditSessions, LatestFilmState, UpdateActivity
from reelmart.streaming.feeds import (
    DEFAULT_BATCHES,
    StreamingJob,
    run_available_now,
    replay_as_stream,
    create_replay_session,
    stream_landed_files,
)
from reelmart.streaming.intake import CsvIngest, DistinctCredits, ReleaseChecks
from reelmart.streaming.marts import YearThemeMart


def _backfill(
    spark: SparkSession, data_dir: str, job: StreamingJob, *table_names: str
) -> DataFrame:
    session = create_replay_session(
        union_all(load(spark, data_dir, name) for name in table_names)
    )
    run_available_now(
        job.writers(
            *[
                replay_as_stream(
                    load(session, data_dir, name), f"{job.folder}/feeds/{name}"
                )
                for name in table_names
            ]
        )
    )
    return job.read()


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest release CSV files as they land, loading each delivery exactly once."""
    folder = resolve_output_folder(spark, output_dir)
    files = load(spark, data_dir, "source_files").filter(
        col("file_name") == RELEASES.csv_name
    )
    landing = restore_landing(files, [RELEASES.csv_name], f"{folder}/feeds/landing")
    job = CsvIngest(spark, folder, landing, RELEASES)
    run_available_now(
        job.writers(
            stream_landed_files(
                spark,
                landing,
                RELEASES.csv_name,
                math.ceil(files.count() / DEFAULT_BATCHES),
            )
        )
    )
    return job.read()


def stream_distinct_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage cast credits from a stream, appending each distinct credit once."""
    return _backfill(
        spark,
        data_dir,
        DistinctCredits(spark, resolve_output_folder(spark, output_dir)),
        "actors",
    )


def stream_release_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate streamed releases against the film table, and count them by country and verdict."""
    job = ReleaseChecks(
        spark, resolve_output_folder(spark, output_dir), load(spark, data_dir, "movies")
    )
    return _backfill(spark, data_dir, job, "releases")


def stream_year_theme_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the year-and-theme mart as films and themes arrive, retracting films with a duplicate id."""
    job = YearThemeMart(
        spark,
        resolve_output_folder(spark, output_dir),
        load(spark, data_dir, "theme_groups"),
    )
    return _backfill(spark, data_dir, job, "movies", "themes")


def stream_latest_film_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current record of every edited film from an out-of-order edit stream."""
    return _backfill(
        spark,
        data_dir,
        LatestFilmState(spark, resolve_output_folder(spark, output_dir)),
        "movie_updates",
    )


def stream_update_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the edit stream by edit day: volume, deletions and late arrivals."""
    return _backfill(
        spark,
        data_dir,
        UpdateActivity(spark, resolve_output_folder(spark, output_dir)),
        "movie_updates",
    )


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each film's streamed edits, to identify heavily revised or disputed records."""
    return _backfill(
        spark,
        data_dir,
        EditSessions(spark, resolve_output_folder(spark, output_dir)),
        "movie_updates",
    )
