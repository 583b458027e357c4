"""Data lake sink: typed Parquet under `raw/<table>.parquet`, with reports on the last load under `reports/`."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelmart.operators.rows import create_literal_df
from reelmart.runtime.files import SharedPath
from reelmart.runtime.parallel import run_concurrently
from reelmart.sinks.journal import Journal
from reelmart.sinks.lease import RunLease
from reelmart.sources.tables import table_path

log = logging.getLogger(__name__)


def raw_prefix(lake: str) -> str:
    """Return the lake directory that contains the raw catalogue tables."""
    return f"{lake}/raw"


def report_path(lake: str, name: str) -> str:
    return table_path(f"{lake}/reports", name)


def write_parquet(df: DataFrame, path: str) -> int:
    """Overwrite the Parquet table at `path` and return the number of rows written. Raises if the write fails."""
    observation = Observation()
    df.observe(observation, count("*").alias("n_rows")).write.mode("overwrite").parquet(
        path
    )
    return observation.get["n_rows"]


class LockedLake:
    """A lake to which this run has exclusive write access. Acquire one with `hold_lake`.

    A load is staged in `standby/` and committed to the journal only after all its tables are written. Each staged
    table is then swapped with the one in `raw/`, leaving the previous version in `standby/` until the next load.
    """

    def __init__(self, spark: SparkSession, root: str, lease: RunLease):
        self.spark = spark
        self.root = root
        self._lease = lease
        self._loads = Journal(spark, f"{root}/loads/journal")
        self._switch()

    @property
    def row_counts(self) -> dict[str, int]:
        """The row count of every table loaded so far."""
        return (self._loads.last or {}).get("row_counts", {})

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace the tables in one all-or-nothing commit, update the `row_counts` report and return their counts."""
        marker = f"_load-{uuid.uuid4().hex}"

        def stage_table(name: str) -> tuple[str, int]:
            standby_path = self._path("standby", name)
            n_rows = write_parquet(tables[name], str(standby_path))
            (standby_path / marker).write_text("")
            return name, n_rows

        counts = dict(run_concurrently(self.spark, stage_table, tables))
        self._lease.renew()
        self._loads.append(
            {
                "marker": marker,
                "tables": list(tables),
                "row_counts": self.row_counts | counts,
            }
        )
        self._switch()
        log.info(
            "landed %s",
            ", ".join(f"{n_rows} rows of {name}" for name, n_rows in counts.items()),
        )
        report_df = create_literal_df(
            self.spark, self.row_counts.items(), "table_name string, n_rows bigint"
        )
        write_parquet(report_df.coalesce(1), report_path(self.root, "row_counts"))
        return counts

    def _switch(self) -> None:
        """Swap the last committed load into `raw/`, resuming any swap that a crashed run left incomplete."""
        last_load = self._loads.last
        for name in last_load["tables"] if last_load else ():
            live_path, standby_path, swap_path = (
                self._path(zone, name) for zone in ("raw", "standby", "leaving")
            )
            if (standby_path / last_load["marker"]).exists():
                if live_path.exists():
                    live_path.move(swap_path)
                standby_path.move(live_path)
            if swap_path.exists():
                swap_path.move(standby_path)

    def _path(self, zone: str, name: str) -> SharedPath:
        return SharedPath(self.spark, table_path(f"{self.root}/{zone}", name))


@contextmanager
def hold_lake(spark: SparkSession, lake: str | LockedLake) -> Iterator[LockedLake]:
    """Lock a lake until the context exits, or raise `RunActiveError`. An existing `LockedLake` is yielded as is."""
    if isinstance(lake, LockedLake):
        yield lake
    else:
        with RunLease(spark, f"{lake}/loads/runs") as lease:
            yield LockedLake(spark, lake, lease)


def write_lake(tables: Mapping[str, DataFrame], lake: str) -> dict[str, int]:
    """Lock the lake, replace the given tables and return their row counts."""
    with hold_lake(next(iter(tables.values())).sparkSession, lake) as locked_lake:
        return locked_lake.write(tables)
