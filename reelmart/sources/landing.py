"""The landing folder, where deliveries arrive.

A delivered file can be at any depth under the folder and is named `<file_name>` or `<file_id>-<file_name>`, for
example `archive.zip` or `0/17-movies.csv`.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, substring_index

from reelmart.runtime.files import SharedPath, create_in_task
from reelmart.runtime.scratch import new_scratch_path
from reelmart.sources.listing import list_files

FILES_PER_FOLDER = 10_000

_DELIVERY_NAME_PATTERN = r"(?:\A|/)(?:(-?\d+)-)?([^/]*)\z"


def list_deliveries(
    spark: SparkSession, landing: str, file_names: Iterable[str]
) -> DataFrame:
    """List landed files matching `file_names`: the `list_files` columns plus `file_id`, `file_name`, `table_name`."""
    return parse_delivery_paths(list_files(spark, landing), file_names)


def parse_delivery_paths(files: DataFrame, file_names: Iterable[str]) -> DataFrame:
    """Parse `file_id`, `file_name` and `table_name` from each file's `path`, and filter to `file_names`."""
    file_name = regexp_extract("path", _DELIVERY_NAME_PATTERN, 2)
    parsed_columns = {
        "file_id": regexp_extract("path", _DELIVERY_NAME_PATTERN, 1).try_cast("bigint"),
        "file_name": file_name,
        "table_name": substring_index(file_name, ".", 1),
    }
    return files.withColumns(parsed_columns).filter(col("file_name").isin(*file_names))


def delivery_glob(file_name: str) -> str:
    """Return a `pathGlobFilter` pattern that matches deliveries of `file_name`."""
    return f"{{{file_name},*[0-9]-{file_name}}}"


def restore_landing(
    source_files: DataFrame, file_names: Sequence[str], folder: str | None = None
) -> str:
    """Write the named deliveries from a `source_files` table to a landing folder, by default in scratch space."""
    if unsafe_names := [
        name for name in file_names if not re.fullmatch(r"\w[\w.-]*", name)
    ]:
        raise ValueError(f"not plain file names: {unsafe_names}")
    landing = SharedPath(
        source_files.sparkSession,
        folder or new_scratch_path(source_files.sparkSession, "landing"),
    )
    landing.make_folder()
    deliveries = source_files.filter(col("file_name").isin(*file_names)).select(
        "file_id", "file_name", "content"
    )
    written_ids = deliveries.mapInArrow(
        partial(_write_files, str(landing)), "file_id bigint"
    )
    written_ids.write.format("noop").mode("append").save()
    return str(landing)


def _write_files(
    landing: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, name, content in zip(
            batch["file_id"].to_pylist(), batch["file_name"], batch["content"]
        ):
            with create_in_task(
                f"{landing}/{file_id // FILES_PER_FOLDER}/{file_id}-{name}"
            ) as file:
                file.write(content.as_buffer())
        yield batch.select(["file_id"])
