"""Tests for archive extraction and Parquet loading. The invalid archives are synthetic and deliberately corrupted."""

import hashlib
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from reelmart.plans import jobs as plans
from reelmart.schemas import MANIFEST
from reelmart.sources import jobs
from reelmart.sources.archives import extract_members
from reelmart.sources.landing import list_deliveries
from tests.deliveries import archive_bytes, read_source_files, land, source_files, unzip
from tests.helpers import assert_same_rows


def parquet_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def test_lists_deliveries_recursively_with_optional_file_id(spark, tmp_path):
    paths = [
        "archive.zip",
        "2024/03/7-archive.zip",
        "old-archive.zip",
        "_draft/8-archive.zip",
        "9-movies.csv",
    ]
    deliveries_df = list_deliveries(
        spark, land(tmp_path, dict.fromkeys(paths, b"")), ["archive.zip"]
    )
    assert_same_rows(
        deliveries_df.select("delivery", "file_id"),
        [("archive.zip", None), ("2024/03/7-archive.zip", 7)],
    )


def test_extracts_only_requested_members_and_reports_corrupt_archives(spark, tmp_path):
    extra_members = {
        "posters/1.jpg": b"poster",
        "backup/movies.csv": b"stale",
        "../movies.csv": b"outside",
    }
    valid_archive = archive_bytes(
        {"movies.csv": b"films", "crew.csv": b"people", **extra_members}
    )
    archives = {
        "1-archive.zip": valid_archive,
        "2-archive.zip": archive_bytes(
            {"movies.csv": None, "crew.csv": b"", **extra_members}
        ),
        "3-archive.zip": valid_archive[:-30],
        "4-archive.zip": valid_archive.replace(b"people", b"PEOPLE"),
        "5-archive.zip": b"",
        "6-archive.zip": valid_archive[200:],
        "7-archive.zip": archive_bytes({spec.csv_name: None for spec in MANIFEST}),
    }
    deliveries_df = list_deliveries(
        spark, land(tmp_path / "landing", archives), ["archive.zip"]
    )
    land(tmp_path / "out", {"1-archive.zip/movies.csv": b"from an earlier run"})
    report_df = extract_members(
        deliveries_df, ["movies.csv", "crew.csv"], str(tmp_path / "out")
    )

    def make_failure_rows(file_id, status):
        return [
            (file_id, member, status, None) for member in ("movies.csv", "crew.csv")
        ]

    expected = [(1, "movies.csv", "extracted", 5), (1, "crew.csv", "extracted", 6)]
    expected += [
        (2, "movies.csv", "missing", None),
        (2, "crew.csv", "extracted", 0),
        *make_failure_rows(7, "missing"),
    ]
    expected += [
        row
        for file_id in (3, 4, 5, 6)
        for row in make_failure_rows(file_id, "unreadable")
    ]
    assert_same_rows(
        report_df.select("file_id", "member", "status", "n_bytes"), expected
    )
    extracted_files = {
        path.name: path.read_bytes()
        for path in (tmp_path / "out/1-archive.zip").iterdir()
    }
    assert extracted_files == {"movies.csv": b"films", "crew.csv": b"people"}
    assert not list(tmp_path.glob("out/*.csv")) and not list(tmp_path.rglob("*.part"))


@pytest.mark.parametrize(
    "member", ["../movies.csv", "/etc/movies.csv", "a/../../b", "..\\movies.csv"]
)
def test_extraction_rejects_path_traversal(spark, tmp_path, member):
    with pytest.raises(ValueError, match="outside the destination"):
        extract_members(spark.range(0), [member], str(tmp_path))


def test_extraction_matches_python_reference(spark, medium_data):
    expected = []
    for file_id, content in read_source_files(medium_data, "archive.zip"):
        members = unzip(content)
        for name in (spec.csv_name for spec in MANIFEST):
            if members and name in members:
                expected.append(
                    (
                        file_id,
                        name,
                        "extracted",
                        len(members[name]),
                        hashlib.md5(members[name]).hexdigest(),
                    )
                )
            else:
                expected.append(
                    (file_id, name, "missing" if members else "unreadable", None, None)
                )
    assert_same_rows(jobs.extract_archive_members(spark, medium_data), expected)


@pytest.fixture
def drifting(catalogue):
    return catalogue(
        source_files=source_files(
            (
                "themes.parquet",
                parquet_bytes(theme=pa.array(["a", ""], pa.large_string()), id=[1, 1]),
            ),
            (
                "themes.parquet",
                parquet_bytes(THEME=["b"], ID=pa.array([2], pa.int32()), Extra=[0.5]),
            ),
            ("themes.parquet", parquet_bytes(id=[3])),
            ("themes.parquet", parquet_bytes(other=[4])),
            ("posters.parquet", parquet_bytes(id=[5])),
        )
    )


def test_schema_drift_is_reported_per_file_and_column(spark, drifting):
    assert_same_rows(
        jobs.parquet_schema_drift(spark, drifting).drop("table_name"),
        [
            (2, "theme", "case"),
            (2, "id", "case"),
            (2, "id", "type"),
            (2, "extra", "extra"),
            (3, "theme", "missing"),
            (4, "id", "missing"),
            (4, "theme", "missing"),
            (4, "other", "extra"),
        ],
    )


def test_parquet_loads_by_column_name_and_rerun_overwrites(spark, drifting, tmp_path):
    for _ in range(2):
        plans.load_parquet_by_name(spark, drifting, str(tmp_path / "out"))
        assert_same_rows(
            spark.table("raw.themes"),
            [(1, "a"), (1, ""), (2, "b"), (3, None), (None, None)],
        )
    assert spark.table("raw.movies").count() == 0


def test_load_parquet_by_name_matches_python_reference(spark, medium_data):
    plans.load_parquet_by_name(spark, medium_data)
    for spec in MANIFEST:
        arrow_tables = [
            pq.read_table(io.BytesIO(content))
            for _, content in read_source_files(medium_data, spec.parquet_name)
        ]
        records = [
            {name.lower(): value for name, value in row.items()}
            for table in arrow_tables
            for row in table.to_pylist()
        ]
        assert_same_rows(
            spark.table(f"raw.{spec.name}"),
            [tuple(map(record.get, spec.columns)) for record in records],
        )


def test_write_failure_raises_instead_of_marking_archive_unreadable(spark, tmp_path):
    deliveries_df = list_deliveries(
        spark, land(tmp_path, {"archive.zip": archive_bytes()}), ["archive.zip"]
    )
    with pytest.raises(PythonException, match="Embedded NUL"):
        extract_members(
            deliveries_df.withColumn("delivery", lit("no\0where")),
            ["actors.csv"],
            str(tmp_path / "out"),
        )
