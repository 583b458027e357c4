"""A small append-only transaction log in shared storage that records which files are committed."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from reelmart.runtime.files import SharedPath

Entry = dict[str, Any]


class ConcurrentWriteError(RuntimeError):
    """Another process appended to a journal after this one had read it."""


class Journal:
    """Sequentially numbered JSON entries, as of when the journal was opened. `last` is the latest entry, or None.

    Each entry is written to its own staging directory, then committed by renaming it to the next sequence number.
    On HDFS and POSIX file systems only one concurrent writer can claim that number. Object stores have no atomic
    rename, so on those the scheduler must enforce a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = SharedPath(spark, path)
        self._entries = self._folder / "entries"
        self.length = self._count()
        self.last: Entry | None = (
            self._read(self.length - 1)["entry"] if self.length else None
        )

    def append(self, entry: Entry) -> None:
        """Commit an entry. Raise `ConcurrentWriteError` if another writer appended since this journal was opened."""
        token = uuid.uuid4().hex
        staging_dir = self._folder / f"draft-{token}"
        (staging_dir / "entry.json").write_text(
            json.dumps({"token": token, "entry": entry})
        )
        self._entries.make_folder()
        if (
            not staging_dir.rename(self._slot(self.length))
            or self._read(self.length)["token"] != token
        ):
            raise ConcurrentWriteError(f"{self._folder} was changed by another writer")
        self.length += 1
        self.last = entry

    def _count(self) -> int:
        """Count entries by exponential search, which relies on their numbers being contiguous.

        This avoids listing the thousands of entries that a long-running stream accumulates.
        """
        bound = 1
        while self._slot(bound - 1).exists():
            bound *= 2
        return bisect_left(
            range(bound - 1),
            True,
            lo=bound // 2,
            key=lambda index: not self._slot(index).exists(),
        )

    def _slot(self, index: int) -> SharedPath:
        return self._entries / f"{index:010d}"

    def _read(self, index: int) -> Entry:
        return json.loads((self._slot(index) / "entry.json").read_text())
