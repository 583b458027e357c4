"""Build source files for ingestion tests and parse them in plain Python as a reference implementation."""

import csv
import io
import re
import zipfile
from datetime import date
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.types import StructField

from reelmart.schemas import MANIFEST, TableSpec
from tests.helpers import utc_timestamp


def csv_bytes(spec: TableSpec, rows=()) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([spec.columns, *rows])
    return buffer.getvalue().encode()


def archive_bytes(members: dict[str, bytes | None] | None = None, **tables) -> bytes:
    """Build a zip of all nine CSV files from the given rows. `members` adds or replaces files; None removes one."""
    files = {
        spec.csv_name: csv_bytes(spec, tables.get(spec.name, ())) for spec in MANIFEST
    } | (members or {})
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in files.items():
            if content is not None:
                archive.writestr(name, content)
    return buffer.getvalue()


def land(landing_dir: Path, files: dict[str, bytes]) -> str:
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    return str(landing_dir)


def source_files(*files: tuple[str, bytes]) -> list[tuple]:
    """Build `source_files` rows with file IDs starting at 1."""
    return [
        (file_id, name, utc_timestamp("2024-03-01"), content)
        for file_id, (name, content) in enumerate(files, start=1)
    ]


def read_source_files(data_dir: str, file_name: str) -> list[tuple[int, bytes]]:
    files = pq.read_table(f"{data_dir}/source_files.parquet").to_pylist()
    return sorted(
        (file["file_id"], file["content"])
        for file in files
        if file["file_name"] == file_name
    )


def parse_csv(content: bytes, spec: TableSpec) -> tuple[list[tuple], list[tuple]]:
    """Parse a CSV file into valid rows and (record_no, reason, column_name, raw_value) errors."""
    csv.field_size_limit(len(content) + 1)
    header, *records = list(csv.reader(io.StringIO(content.decode(), newline=""))) or [
        []
    ]
    if header != spec.columns:
        return [], [(0, "bad_header", None, None)]
    rows, errors = [], []
    for record_no, record in enumerate(records, start=1):
        try:
            if len(record) != len(header):
                raise ValueError("field_count", None, None)
            rows.append(tuple(map(_parse_field, record, spec.schema)))
        except ValueError as error:
            errors.append((record_no, *error.args))
    return rows, errors


def unzip(content: bytes) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None


def parse_valid_archives(data_dir: str) -> dict[str, list[tuple]]:
    tables = {spec.name: [] for spec in MANIFEST}
    for _, content in read_source_files(data_dir, "archive.zip"):
        members = unzip(content) or {}
        parsed = {
            spec.name: parse_csv(members.get(spec.csv_name, b""), spec)
            for spec in MANIFEST
        }
        if not any(errors for _, errors in parsed.values()):
            for name, (rows, _) in parsed.items():
                tables[name] += rows
    return tables


def _parse_field(text: str, field: StructField):
    data_type = field.dataType.simpleString()
    if data_type == "string":
        return text
    if text in ("", "NA", "N/A", "NaN", "NULL", "null"):
        return None
    if data_type == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            pass
    if data_type != "date" and re.fullmatch(r"-?\d+(\.\d+)?", text):
        number = Decimal(text)
        limit = 2**31 if data_type == "int" else 2**63
        if data_type == "float":
            return float(np.float32(text))
        if number == int(number) and -limit <= number < limit:
            return int(number)
    raise ValueError("bad_value", field.name, text)
