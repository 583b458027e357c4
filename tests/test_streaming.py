"""Feed each streaming job across two runs, simulating a crash just before Spark commits the first run's last batch."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.operators.rows import create_literal_df
from reelmart.runtime.scratch import materialize, new_scratch_path
from reelmart.schemas import (
    ACTORS,
    MOVIE_UPDATES,
    MOVIES,
    RELEASES,
    THEME_GROUPS,
    THEMES,
)
from reelmart.streaming.edits import EditSessions, LatestFilmState, UpdateActivity
from reelmart.streaming.feeds import (
    run_available_now,
    create_foreach_batch_writer,
    replay_as_stream,
    create_replay_session,
    stream_landed_files,
    read_parquet_stream,
)
from reelmart.streaming.intake import CsvIngest, DistinctCredits, ReleaseChecks
from reelmart.streaming.jobs import stream_csv_ingest
from reelmart.streaming.marts import YearThemeMart
from tests.deliveries import csv_bytes, read_source_files, land, parse_csv
from tests.helpers import assert_same_rows, edit, film, utc_timestamp


def delete_last_commit(job_folder: Path) -> None:
    """Delete each checkpoint's last commit so a restart replays a batch whose output has already been written."""
    for commits_folder in job_folder.glob("*checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_folder.iterdir() if path.name.isdigit()
        )
        for path in [
            commits_folder / str(last_batch_id),
            *commits_folder.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()


@pytest.fixture
def sitting(spark, tmp_path):
    """Return a runner that adds a Parquet file to each input, then restarts the job from the same folder."""

    def run(job_factory, *inputs):
        streams = []
        for spec, rows in inputs:
            folder = tmp_path / spec.name
            folder.mkdir(exist_ok=True)
            table = pa.Table.from_pylist(
                [dict(zip(spec.columns, row)) for row in rows],
                to_arrow_schema(spec.schema),
            )
            pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")
            streams.append(read_parquet_stream(spark, str(folder), spec.schema))
        delete_last_commit(tmp_path / "job")
        job = job_factory(spark, str(tmp_path / "job"))
        run_available_now(job.writers(*streams))
        return job

    return run


def test_replay_emits_each_row_exactly_once_across_batches(spark, tmp_path):
    batches = []
    for _ in range(2):
        stream = replay_as_stream(
            spark.range(10, numPartitions=1), f"{tmp_path}/feed", batches=3
        )
        run_available_now(
            [
                create_foreach_batch_writer(
                    stream,
                    f"{tmp_path}/checkpoint",
                    lambda batch_df, _: batches.append(batch_df.collect()),
                )
            ]
        )
    assert len(batches) == 3 and sorted(
        row.id for batch in batches for row in batch
    ) == list(range(10))


def test_scratch_space_does_not_grow_across_batches(spark, tmp_path):
    scratch_root = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    entry_counts = []

    def process_batch(batch_df, _):
        materialize(batch_df)
        entry_counts.append(len(list(scratch_root.iterdir())))

    run_available_now(
        [
            create_foreach_batch_writer(
                replay_as_stream(
                    spark.range(20, numPartitions=1), f"{tmp_path}/feed", 20
                ),
                f"{tmp_path}/state",
                process_batch,
            )
        ]
    )
    assert entry_counts == [len(list(scratch_root.iterdir())) + 1] * 20


def test_large_backfill_uses_rocksdb_without_changing_session_conf(spark, tmp_path):
    rows = [(1, "Ann"), (2, "Bob"), (1, "Ann")]
    original_conf = spark.conf.getAll
    session = create_replay_session(
        create_literal_df(spark, rows, ACTORS.schema), heap_bytes=0
    )
    job = DistinctCredits(spark, str(tmp_path))
    run_available_now(
        job.writers(
            replay_as_stream(
                create_literal_df(session, rows, ACTORS.schema), f"{tmp_path}/feed"
            )
        )
    )
    assert_same_rows(job.read(), rows[:2])
    assert list(tmp_path.rglob("*.changelog")) and spark.conf.getAll == original_conf


def test_credits_are_deduplicated_and_null_ids_are_quarantined(sitting):
    sitting(
        DistinctCredits, (ACTORS, [(1, "Ann"), (1, "Ann"), (1, None), (None, "Bob")])
    )
    job = sitting(
        DistinctCredits, (ACTORS, [(1, "Ann"), (1, None), (1, ""), (None, "Bob")])
    )
    assert_same_rows(job.read(), [(1, "Ann"), (1, None), (1, "")])
    assert_same_rows(job.quarantine.read(), [(None, "Bob")] * 2)


def test_stale_edit_does_not_override_newer_update_or_delete(sitting):
    first_batch = [
        edit(5, 1, "2024-03-05", name="New"),
        edit(6, 2, "2024-03-05", deleted=True),
        edit(7, 3, "2024-03-05"),
    ]
    assert sitting(LatestFilmState, (MOVIE_UPDATES, first_batch)).read().count() == 2
    second_batch = [
        edit(1, 1, "2020-01-01", name="Old"),
        edit(2, 2, "2024-03-01"),
        edit(8, 3, "2024-03-05", deleted=True),
    ]
    assert_same_rows(
        sitting(LatestFilmState, (MOVIE_UPDATES, second_batch))
        .read()
        .select("id", "name"),
        [(1, "New")],
    )


def test_late_edit_updates_activity_for_its_event_date(sitting):
    boundary_edit = edit(1, 1, "2024-03-01 10:00", "2024-03-01 11:00")
    sitting(UpdateActivity, (MOVIE_UPDATES, [boundary_edit, edit(2, 1, "2024-03-20")]))
    late_edit = edit(3, 1, "2024-03-01 23:59", "2024-03-21", deleted=True)
    job = sitting(UpdateActivity, (MOVIE_UPDATES, [boundary_edit, late_edit]))
    assert_same_rows(
        job.read(), [(date(2024, 3, 1), 2, 1, 1, 1), (date(2024, 3, 20), 1, 1, 0, 0)]
    )


def test_late_edit_merges_two_sessions(sitting):
    def format_timestamp(time):
        return f"2024-03-01 {time}"

    first_batch = [
        edit(1, 1, format_timestamp("10:00")),
        edit(2, 1, format_timestamp("10:50")),
        edit(3, 1, format_timestamp("11:20")),
        edit(4, 2, format_timestamp("10:00")),
    ]
    assert sitting(EditSessions, (MOVIE_UPDATES, first_batch)).read().count() == 4
    job = sitting(
        EditSessions,
        (
            MOVIE_UPDATES,
            [
                first_batch[0],
                edit(5, 1, format_timestamp("10:25"), deleted=True),
                edit(6, 2, format_timestamp("09:31")),
            ],
        ),
    )
    expected_sessions = [
        (1, "10:00", "10:50", 3, 1),
        (1, "11:20", "11:20", 1, 0),
        (2, "09:31", "10:00", 2, 0),
    ]
    assert_same_rows(
        job.read(),
        [
            (
                film_id,
                utc_timestamp(format_timestamp(start)),
                utc_timestamp(format_timestamp(end)),
                *counts,
            )
            for film_id, start, end, *counts in expected_sessions
        ],
    )


def test_mart_retracts_duplicate_ids_and_applies_late_arriving_themes(spark, sitting):
    def make_mart(session, folder):
        return YearThemeMart(
            session,
            folder,
            create_literal_df(spark, [("grief", "Drama")], THEME_GROUPS.schema),
        )

    job = sitting(
        make_mart,
        (MOVIES, [film(1, 2020, 90), film(2, 2021, 80)]),
        (THEMES, [(3, "grief"), (None, "grief")]),
    )
    assert_same_rows(job.read(), [(2020, None, 1, 90, 1), (2021, None, 1, 80, 1)])
    job = sitting(
        make_mart,
        (MOVIES, [film(2, None), film(3, 2020), film(4, 2025), film(None, 2020)]),
        (THEMES, [(1, "grief")]),
    )
    assert_same_rows(job.read(), [(2020, "Drama", 2, 90, 1), (2020, None, 1, None, 0)])


def test_releases_are_routed_and_counted_by_first_failed_check(spark, sitting):
    def make_release_checks(session, folder):
        return ReleaseChecks(
            session,
            folder,
            create_literal_df(spark, [film(1, 2020), film(2), film(2)], MOVIES.schema),
        )

    def make_release(film_id, release_date):
        return (film_id, None, release_date, "Disc", "")

    valid_row = make_release(1, date(2020, 1, 1))
    invalid_rows = {
        "null_id": make_release(None, None),
        "unknown_film": make_release(9, None),
        "dropped_film": make_release(2, None),
        "no_date": make_release(1, None),
        "too_early": make_release(1, date(2019, 12, 31)),
    }
    sitting(make_release_checks, (RELEASES, [valid_row, *invalid_rows.values()]))
    job = sitting(make_release_checks, (RELEASES, [valid_row]))
    assert_same_rows(job.accepted.read(), [valid_row, valid_row])
    assert_same_rows(
        job.quarantine.read(), [(*row, reason) for reason, row in invalid_rows.items()]
    )
    assert_same_rows(
        job.read(), [(None, "ok", 2), *[(None, reason, 1) for reason in invalid_rows]]
    )


def test_csv_ingest_loads_redelivered_file_only_once(spark, tmp_path):
    def ingest_files(files):
        delete_last_commit(tmp_path / "job")
        landing_folder = land(tmp_path / "landing zone", files)
        job = CsvIngest(spark, str(tmp_path / "job"), landing_folder)
        run_available_now(
            job.writers(stream_landed_files(spark, landing_folder, "releases.csv"))
        )
        return job

    row = (1, "Estra", date(2020, 2, 29), "", "06")
    two_row_csv = csv_bytes(RELEASES, [row, row])
    one_row_csv = csv_bytes(RELEASES, [row])
    # Synthetic row with a deliberately invalid date: 2021 is not a leap year.
    invalid_csv = csv_bytes(RELEASES, [row, (2, "Estra", "2021-02-29", "", "")])
    ingest_files(
        {
            "1-releases.csv": two_row_csv,
            "2-releases.csv": two_row_csv,
            "3-releases.csv": invalid_csv,
            "4-movies.csv": one_row_csv,
        }
    )
    ingest_files({"7-releases.csv": b""})
    job = ingest_files(
        {"later/5-releases.csv": two_row_csv, "6-releases.csv": one_row_csv}
    )
    assert_same_rows(spark.table("live.ingested_releases"), [row] * 3)
    quarantined_files = [
        (Path(row.path).name, row.status) for row in job.quarantine.read().collect()
    ]
    assert_same_rows(
        quarantined_files,
        [("3-releases.csv", "bad_records"), ("7-releases.csv", "bad_header")],
    )


def test_csv_backfill_matches_python_reference(spark, medium_data):
    parsed_files = [
        parse_csv(content, RELEASES)
        for content in {
            content for _, content in read_source_files(medium_data, "releases.csv")
        }
    ]
    assert_same_rows(
        stream_csv_ingest(spark, medium_data),
        [row for rows, errors in parsed_files if not errors for row in rows],
    )
