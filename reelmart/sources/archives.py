"""Extract named members from zip archives, for which Spark has no built-in data source."""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, when

from reelmart.runtime.files import SharedPath, create_in_task, open_input_file
from reelmart.runtime.scratch import materialize, materialize_measured
from reelmart.sources.listing import estimate_read_cost, repartition_by_cost

ARCHIVE_NAME = "archive.zip"
EXTRACTED = "extracted"
MISSING = "missing"
UNREADABLE = "unreadable"

_CHUNK_BYTES = 1 << 20
_EXTRACT_RESULT_SCHEMA = pa.schema(
    {
        "delivery": pa.string(),
        "file_id": pa.int64(),
        "member": pa.string(),
        "status": pa.string(),
        "path": pa.string(),
        "n_bytes": pa.int64(),
        "md5": pa.string(),
    }
)
_EXTRACT_RESULT_DDL = "delivery string, file_id bigint, member string, status string, path string, n_bytes bigint, md5 string"


def extract_members(
    archives_df: DataFrame, members: Sequence[str], destination: str
) -> DataFrame:
    """Extract `members`, matched by exact name, from the listed archives to `<destination>/<delivery>/<member>`.

    Returns one row per archive and member with its `status` and, if extracted, the file's `path`, `n_bytes` and `md5`.
    A corrupt member marks the whole archive as unreadable; a missing member does not affect the others.

    Each member is processed independently and streamed from a seekable file, so an archive may be larger than
    memory and unrequested members, such as posters, are never read.
    """
    if unsafe_members := [
        name
        for name in members
        if {"", ".", ".."} & set(name.replace("\\", "/").split("/"))
    ]:
        raise ValueError(
            f"members would be written outside the destination: {unsafe_members}"
        )
    folder = str(SharedPath(archives_df.sparkSession, destination))
    requested_df = archives_df.select(
        "delivery",
        "file_id",
        "path",
        "n_bytes",
        explode(lit(list(members))).alias("member"),
    )
    members_df, metrics = materialize_measured(
        requested_df, "members", cost=F.sum(estimate_read_cost())
    )
    results_df = repartition_by_cost(members_df, metrics["cost"]).mapInArrow(
        partial(_extract_batches, folder), _EXTRACT_RESULT_DDL
    )

    is_corrupt = bool_or(col("status") == UNREADABLE).over(
        Window.partitionBy("delivery")
    )
    metadata_columns = {
        name: when(~is_corrupt, col(name)) for name in ("path", "n_bytes", "md5")
    }
    status = when(is_corrupt, UNREADABLE).otherwise(col("status"))
    return materialize(
        results_df.withColumns({"status": status, **metadata_columns}), "extracted"
    )


class _ArchiveReader(io.BufferedReader):
    """Reader that raises `OSError` on seeks before the start, as `zipfile` expects when probing for optional records."""

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return super().seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise io.UnsupportedOperation(error) from error


def _extract_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            row
            | _extract_member(
                row["path"],
                row["member"],
                f"{folder}/{row['delivery']}/{row['member']}",
            )
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, _EXTRACT_RESULT_SCHEMA)


def _extract_member(archive_path: str, member: str, target_path: str) -> dict:
    null_metadata = {"path": None, "n_bytes": None, "md5": None}
    digest = hashlib.md5(usedforsecurity=False)
    with _ArchiveReader(open_input_file(archive_path)) as stream:
        try:
            archive = _call_with_zip_error_handling(zipfile.ZipFile, stream)
            if member not in archive.namelist():
                return {"status": MISSING, **null_metadata}
            with _call_with_zip_error_handling(
                archive.open, member
            ) as source, create_in_task(target_path) as sink:
                while chunk := _call_with_zip_error_handling(source.read, _CHUNK_BYTES):
                    sink.write(chunk)
                    digest.update(chunk)
                n_bytes = sink.tell()
        except zipfile.BadZipFile:
            return {"status": UNREADABLE, **null_metadata}
    return {
        "status": EXTRACTED,
        "path": target_path,
        "n_bytes": n_bytes,
        "md5": digest.hexdigest(),
    }


def _call_with_zip_error_handling(func: Callable[[Any], Any], argument: Any) -> Any:
    """Call `func`, raising `BadZipFile` for corrupt, encrypted or unsupported archives. Storage errors fail the task."""
    try:
        return func(argument)
    except pa.ArrowException:
        raise
    except (
        zlib.error,
        lzma.LZMAError,
        EOFError,
        RuntimeError,
        ValueError,
        OSError,
    ) as error:
        if (
            isinstance(error, OSError)
            and not isinstance(error, ValueError)
            and str(error) != "Invalid data stream"
        ):
            raise
        raise zipfile.BadZipFile(error) from error
