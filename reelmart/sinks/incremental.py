"""Incrementally updated Parquet tables whose write cost scales with the data a batch affects, not the table size."""

import re
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, when
from pyspark.sql.types import StructType

from reelmart.functions.sql_text import identifier
from reelmart.operators.joins import equi_join
from reelmart.operators.rows import create_literal_df, union_all
from reelmart.runtime.files import SharedPath
from reelmart.runtime.sizing import SHUFFLE_PARTITIONS, estimate_input_bytes
from reelmart.sinks.journal import Journal
from reelmart.sinks.warehouse import LIVE, Warehouse

# Optional tombstone column: when true, the change row deletes its key.
DELETED_COLUMN = "_deleted"
MAX_CHANGE_SETS = 16
BYTES_PER_BUCKET = 64 << 20

# A bucket's layers rotate through this many directories, so the next write does not overwrite files a reader has open.
_N_LAYER_FOLDERS = 2 * (MAX_CHANGE_SETS + 1)


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _parquet_source_sql(path: str, subdirs: Sequence[str] = ()) -> str:
    escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
    return "parquet." + identifier(
        f"{escaped_path}/{{{','.join(subdirs)}}}" if subdirs else escaped_path
    )


@dataclass(frozen=True)
class LiveView:
    """The catalog view `live.<name>`, which exposes an incremental table as of its last committed batch."""

    warehouse: Warehouse
    name: str
    columns: Sequence[str] = ("*",)
    condition: str = "true"

    @property
    def folder(self) -> str:
        """The warehouse directory of the view's underlying table."""
        return f"{self.warehouse.root}/{LIVE}/{self.name}/table"

    def of(self, df: DataFrame) -> DataFrame:
        return df.filter(self.condition).selectExpr(*self.columns)

    def point_at(self, source_sql: str) -> None:
        sql = f"SELECT {', '.join(self.columns)} FROM ({source_sql}) WHERE {self.condition}"
        self.warehouse.define_view(self.name, sql, LIVE)


class AppendTable:
    """An append-only table with one partition per batch. Appends are idempotent by batch id."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        view: LiveView | None = None,
    ):
        self._spark = spark
        self._folder = SharedPath(spark, path)
        self._view = view
        self.schema = _to_struct_type(schema)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return it read back from storage."""
        path = self._folder / f"batch_id={batch_id}"
        if (path / "_SUCCESS").exists():
            # A replayed batch must still be evaluated to restore the streaming query's state.
            df.write.format("noop").mode("append").save()
        else:
            df.select(*self.schema.names).to(self.schema).write.mode(
                "overwrite"
            ).parquet(str(path))
        if self._view:
            columns = ", ".join(map(identifier, self.schema.names))
            source_sql = _parquet_source_sql(str(self._folder))
            self._view.point_at(
                f"SELECT {columns} FROM {source_sql} WHERE batch_id <= {batch_id}"
            )
        return df.sparkSession.read.schema(self.schema).parquet(str(path))

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those with a batch id less than `before`."""
        if not self._folder.exists():
            return create_literal_df(self._spark, [], self.schema)
        df = self._spark.read.schema(
            StructType([*self.schema]).add("batch_id", "long")
        ).parquet(str(self._folder))
        return (df if before is None else df.filter(col("batch_id") < before)).drop(
            "batch_id"
        )


@dataclass(frozen=True)
class _Version:
    """Snapshot metadata: each bucket's optional base layer and delta layers, and the buckets the last batch changed."""

    bases: list[int | None] = field(default_factory=list)
    changes: list[list[int]] = field(default_factory=list)
    touched: list[int] | None = None
    batch_id: int = -1

    @classmethod
    def empty(cls, n_parts: int) -> "_Version":
        return cls([None] * n_parts, [[] for _ in range(n_parts)])

    @property
    def parts(self) -> range:
        return range(len(self.bases))

    def next_layer(self, bucket: int) -> int:
        return (
            [self.bases[bucket] or 0, *self.changes[bucket]][-1] + 1
        ) % _N_LAYER_FOLDERS


class KeyedTable:
    """A merge-on-read table on plain Parquet that supports upserts and deletes by key, like `MERGE INTO`.

    Rows are hash-partitioned into buckets by the first key column. A merge adds a delta layer to each affected
    bucket, and reads apply the deltas to the bucket's base layer. Only buckets that have reached `max_change_sets`
    deltas are compacted into a new base. Files become visible only once committed to the journal, so an interrupted
    merge leaves the previous version readable.

    The bucket count `n_parts` is fixed by the first write. By default it is derived from the size of the initial load,
    or from a stream's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        view: LiveView | None = None,
        n_parts: int | None = None,
        max_change_sets: int = MAX_CHANGE_SETS,
    ):
        if not 1 <= max_change_sets <= MAX_CHANGE_SETS:
            raise ValueError(f"a part keeps from 1 to {MAX_CHANGE_SETS} change sets")
        self._spark = spark
        self._folder = str(SharedPath(spark, path))
        self._view = view
        self._n_parts = n_parts
        self._max_change_sets = max_change_sets
        self.schema = _to_struct_type(schema)
        self.keys = list(keys)
        self._stored_schema = (
            StructType([*self.schema])
            .add(DELETED_COLUMN, "boolean")
            .add("_batch", "long")
        )

    @property
    def last_batch(self) -> int:
        """The id of the last loaded or merged batch, or -1 if there is none."""
        return self._open()[1].batch_id

    def read(self) -> DataFrame:
        version = self._open()[1]
        return self._rows(version, version.parts)

    def read_around(self, batch_df: DataFrame) -> DataFrame:
        """Read the table, pruned to the buckets that the first key column of `batch_df` hashes to."""
        version = self._open()[1]
        if len(version.parts) <= 1:
            return self._rows(version, version.parts)
        return self._rows(
            version, batch_df.agg(collect_set(self._part(version))).first()[0]
        )

    def load(self, df: DataFrame) -> None:
        """Write the initial load of a new table as batch 0. Duplicate keys are allowed."""
        journal, version = self._open()
        if version.batch_id >= 0:
            raise FileExistsError(f"{self._folder} already holds a table")
        n_buckets = min(
            estimate_input_bytes(df) // BYTES_PER_BUCKET + 1,
            int(self._spark.conf.get(SHUFFLE_PARTITIONS)),
        )
        version = replace(_Version.empty(self._n_parts or n_buckets), batch_id=0)
        journal.append(asdict(self._rebased(version, version.parts, df)))
        self.show()

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `changes_df`, deleting the keys flagged in `DELETED_COLUMN`.

        `changes_df` must have one row per key, which replaces all existing rows for that key. A batch that is not
        newer than the last committed one is ignored. `batch_id` defaults to the next id.
        """
        journal, version = self._open()
        batch_id = version.batch_id + 1 if batch_id is None else batch_id
        if batch_id <= version.batch_id:
            return
        if not version.parts:
            version = _Version.empty(
                self._n_parts
                or int(changes_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
            )
        if to_compact := {
            bucket
            for bucket in version.parts
            if len(version.changes[bucket]) >= self._max_change_sets
        }:
            version = self._rebased(
                version, to_compact, self._rows(version, to_compact)
            )
        version = replace(version, batch_id=batch_id)
        changed_buckets = self._write(version, changes_df)
        layers = [
            version.changes[bucket]
            + [version.next_layer(bucket)] * (bucket in changed_buckets)
            for bucket in version.parts
        ]
        journal.append(
            asdict(replace(version, changes=layers, touched=sorted(changed_buckets)))
        )
        self.show()

    def show(self) -> None:
        """Refresh the table's view, if it has one, to the last committed batch."""
        if self._view:
            version = self._open()[1]
            column_types = {
                identifier(field.name): field.dataType.simpleString()
                for field in self._stored_schema
            }
            null_columns = ", ".join(
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in column_types.items()
            )
            base_sql, changes_sql = (
                (
                    _parquet_source_sql(f"{self._folder}/rows", dirs)
                    if dirs
                    else f"(SELECT {null_columns} WHERE false)"
                )
                for dirs in _get_base_and_delta_folders(version, version.parts)
            )
            self._view.point_at(
                self._overlay().format(base=base_sql, changes=changes_sql)
            )

    def last_change(self) -> DataFrame:
        """Return the last batch's change feed: removed rows with `sign` -1 and added rows with `sign` 1."""
        version = self._open()[1]
        if version.touched is None:
            return self.read().withColumn("sign", lit(1))
        previous_version = replace(
            version, changes=[layers[:-1] for layers in version.changes]
        )
        last_delta = replace(
            version, changes=[layers[-1:] for layers in version.changes]
        )
        changes_df = self._scan(
            _get_base_and_delta_folders(last_delta, version.touched)[1]
        )
        removed_df = equi_join(
            self._rows(previous_version, version.touched),
            changes_df.select(*self.keys),
            self.keys,
            "left_semi",
            True,
        )
        added_df = changes_df.filter(~col(DELETED_COLUMN)).select(*self.schema.names)
        return union_all(
            [
                removed_df.withColumn("sign", lit(-1)),
                added_df.withColumn("sign", lit(1)),
            ]
        )

    def _open(self) -> tuple[Journal, _Version]:
        journal = Journal(self._spark, f"{self._folder}/journal")
        return journal, _Version(**journal.last or {})

    def _part(self, version: _Version) -> Column:
        key = col(self.keys[0]).cast(self.schema[self.keys[0]].dataType)
        return (
            pmod(F.hash(key), lit(len(version.parts)))
            if len(version.parts) > 1
            else lit(0)
        )

    def _write(self, version: _Version, df: DataFrame) -> set[int]:
        """Write each row to the next layer of its bucket and return the buckets written."""
        flagged_df = (
            df
            if DELETED_COLUMN in df.columns
            else df.withColumn(DELETED_COLUMN, lit(False))
        )
        output_df = flagged_df.withColumn("_batch", lit(version.batch_id)).to(
            self._stored_schema
        )
        output_df = output_df.withColumn("_part", self._part(version))
        if len(version.parts) > 1:
            output_df = output_df.hint("rebalance", "_part")
        layer = lit([version.next_layer(bucket) for bucket in version.parts])[
            col("_part")
        ]
        observation = Observation()
        writer = (
            output_df.withColumn("_layer", layer)
            .observe(observation, collect_set("_part").alias("parts"))
            .write
        )
        writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("_part", "_layer")
        writer.parquet(f"{self._folder}/rows")
        return set(observation.get["parts"])

    def _rebased(
        self, version: _Version, buckets: Collection[int], df: DataFrame
    ) -> _Version:
        """Write `df` as the new base of `buckets` and return a version with their deltas cleared."""
        written_buckets = self._write(version, df)
        bases = list(version.bases)
        deltas = list(version.changes)
        for bucket in buckets:
            bases[bucket], deltas[bucket] = (
                version.next_layer(bucket) if bucket in written_buckets else None
            ), []
        return replace(version, bases=bases, changes=deltas)

    def _rows(self, version: _Version, buckets: Collection[int]) -> DataFrame:
        base_df, changes_df = map(
            self._scan, _get_base_and_delta_folders(version, buckets)
        )
        return self._spark.sql(self._overlay(), base=base_df, changes=changes_df)

    def _overlay(self) -> str:
        """Return the merge-on-read SQL template over `{base}` and `{changes}`.

        Both join inputs are read directly from storage, so adaptive query execution can split a skewed key.
        """
        columns = ", ".join(map(identifier, self.schema.names))
        keys = list(map(identifier, self.keys))
        return f"""
            WITH changes AS (SELECT * FROM {{changes}})
            SELECT {columns} FROM {{base}} base
            LEFT ANTI JOIN changes newer ON {" AND ".join(f"base.{key} <=> newer.{key}" for key in keys)}
            UNION ALL
            SELECT {columns} FROM (
                SELECT inline(array(max_by(struct({columns}, {DELETED_COLUMN}), _batch)))
                FROM changes GROUP BY {", ".join(keys)}
            ) WHERE NOT {DELETED_COLUMN}"""

    def _scan(self, subdirs: Sequence[str]) -> DataFrame:
        if not subdirs:
            return create_literal_df(self._spark, [], self._stored_schema)
        return self._spark.read.schema(self._stored_schema).parquet(
            *[f"{self._folder}/rows/{subdir}" for subdir in subdirs]
        )


def open_keyed_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | str,
    keys: Sequence[str],
    n_parts: int | None = None,
) -> KeyedTable:
    """Open a keyed table, exposed unfiltered as `live.<name>` in the warehouse at `root`."""
    view = LiveView(Warehouse(spark, root), name)
    return KeyedTable(spark, view.folder, schema, keys, view, n_parts)


def open_append_table(
    spark: SparkSession, root: str, name: str, schema: StructType | str
) -> AppendTable:
    """Open an append-only table, exposed unfiltered as `live.<name>` in the warehouse at `root`."""
    view = LiveView(Warehouse(spark, root), name)
    return AppendTable(spark, view.folder, schema, view)


def _get_base_and_delta_folders(
    version: _Version, buckets: Collection[int]
) -> tuple[list[str], list[str]]:
    """Return the relative base directories and delta directories of the given buckets."""
    bases = [
        (bucket, version.bases[bucket])
        for bucket in buckets
        if version.bases[bucket] is not None
    ]
    deltas = [
        (bucket, layer) for bucket in buckets for layer in version.changes[bucket]
    ]
    return tuple(
        [f"_part={bucket}/_layer={layer}" for bucket, layer in layers]
        for layers in (bases, deltas)
    )


def update_running_totals(
    totals: KeyedTable, increments_df: DataFrame, batch_id: int
) -> None:
    """Add signed increments to a small table of running totals, writing only the keys whose totals change.

    `increments_df` has the table's columns and any number of rows per key. Keys whose totals all reach zero are deleted.
    """
    sum_columns = [name for name in totals.schema.names if name not in totals.keys]
    combined_df = union_all(
        [increments_df.withColumn("_is_new", lit(True)), totals.read()]
    )
    change_flags = [F.sum(when(col("_is_new"), col(name))) != 0 for name in sum_columns]
    updated_df = combined_df.groupBy(*totals.keys).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in sum_columns],
        reduce(or_, change_flags).alias("_moved"),
    )
    is_all_zero = ~reduce(or_, [col(name) != 0 for name in sum_columns])
    totals.merge(
        updated_df.filter("_moved").withColumn(DELETED_COLUMN, is_all_zero), batch_id
    )
