"""Warehouse storage with one catalog database per layer and atomic table replacement."""

import json
import re
import threading
import time
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from itertools import chain, count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from reelmart.descriptions import DESCRIPTIONS, Description
from reelmart.functions.sql_text import identifier, literal
from reelmart.runtime.files import SharedPath
from reelmart.runtime.parallel import run_concurrently
from reelmart.runtime.scratch import resolve_output_folder
from reelmart.sinks.journal import Entry, Journal
from reelmart.sinks.lease import DEFAULT_LEASE_SECONDS, RunLease

LAKE = "lake"
RAW = "raw"
STAGED = "staged"
MAIN = "main"
LIVE = "live"
MERGED = "merged"
AUDIT = "audit"
MODELS = "models"
QUARANTINE = "quarantine"


def resolve_layer_database(layer: str | None) -> str:
    """Return a layer's database name: the trimmed, lowercased layer name with no prefix. Defaults to `STAGED`."""
    return STAGED if layer is None else _normalize_name(layer.strip())


def table_name(name: str, layer: str | None = None) -> str:
    """Return the qualified catalog name of a table or view."""
    return f"{resolve_layer_database(layer)}.{_normalize_name(name)}"


def _quarantine_table_name(name: str, layer: str | None) -> str:
    return f"{resolve_layer_database(layer)}_{name}_held"


def _normalize_name(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid layer or table name")
    return name.lower()


@dataclass(frozen=True)
class CandidateTable:
    """A staged table version that is fully written but not yet published under the table's name."""

    name: str
    layer: str
    slot: str
    path: str
    rows: DataFrame


class _TableJournal:
    """Journal of a table or view, tracking its metadata (`content`, empty if none) and the slots claimed by writers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = Journal(spark, f"{folder}/catalog")
        self.content: Entry = dict(self._journal.last or {})
        self.claimed: set[str] = set(self.content.pop("claimed", ()))

    def save(self, content: Entry | None = None, release: str | None = None) -> None:
        content = self.content if content is None else content
        self._journal.append(content | {"claimed": sorted(self.claimed - {release})})


class Warehouse:
    """Layers of tables and views under one root folder, registered in the session's catalog.

    Tables are replaced with a blue/green swap. New data is written to a slot that is neither active nor claimed by
    another writer, and the journal and catalog switch to it only after the write completes. Readers never see partial
    data, a failed write leaves the previous version in place, and reruns alternate between two slots.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_folder(spark, root)
        self.lease: RunLease | None = None
        self._creating_layer = threading.Lock()

    @contextmanager
    def exclusively(
        self, lease_seconds: float = DEFAULT_LEASE_SECONDS
    ) -> Iterator["Warehouse"]:
        """Yield this warehouse with its `lease` acquired, or raise `RunActiveError`. Reuses a lease already held."""
        if self.lease:
            yield self
        else:
            leased_warehouse = copy(self)
            with RunLease(
                self.spark, f"{self.root}/runs", lease_seconds
            ) as leased_warehouse.lease:
                yield leased_warehouse

    def read_table(self, name: str, layer: str | None = None) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(table_name(name, layer))

    def materialize_table(
        self, df: DataFrame, name: str, layer: str | None = None
    ) -> DataFrame:
        """Replace a table with `df` and return the published table."""
        return self.publish(self.stage(df, name, layer))

    def materialize_view(
        self, name: str, sql: str, layer: str | None = None, inputs: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a view and return it. `inputs` lists its dependencies, used by `withdraw_views`."""
        self.define_view(name, sql, layer, inputs)
        return self.read_table(name, layer)

    def define_view(
        self, name: str, sql: str, layer: str | None = None, inputs: Sequence[str] = ()
    ) -> None:
        self._register_view(name, layer, sql)
        self._record(name, layer).save(
            {"sql": sql, "inputs": list(inputs), "created": time.time()}
        )

    def withdraw_views(self, upstream_names: Collection[str]) -> None:
        """Drop all views downstream of the given tables or views. They stay out of the catalog until rebuilt."""
        invalidated = set(upstream_names)
        for name, layer, content in self._stored() if invalidated else ():
            if invalidated.intersection(content.get("inputs", ())):
                invalidated.add(name)
                self._record(name, layer).save({})
                self.spark.sql(f"DROP VIEW IF EXISTS {table_name(name, layer)}")

    def link_table(
        self, name: str, layer: str | None, path: str, schema: StructType
    ) -> DataFrame:
        """Register existing Parquet files as an external table, without copying them, and return the table."""
        self._record(name, layer).save(
            {"path": str(SharedPath(self.spark, path)), "schema": schema.json()}
        )
        return self._register_table(name, layer, path, schema)

    def stage(
        self, df: DataFrame, name: str, layer: str | None = None
    ) -> CandidateTable:
        """Write a table's next version to an unused slot, replacing any quarantined candidate."""
        journal = self._record(name, layer)
        if journal.content:
            # Resync the catalog: a crash between the journal and catalog updates leaves readers on the slot to reuse.
            self._register(name, layer, journal.content)
        self._unregister_table(_quarantine_table_name(name, layer), QUARANTINE)
        slots = chain(["blue", "green"], (f"spare-{number}" for number in count(1)))
        slot = next(
            slot
            for slot in slots
            if slot not in {journal.content.get("slot"), *journal.claimed}
        )
        journal.claimed.add(slot)
        journal.save()
        path = f"{self._folder(name, layer)}/{slot}"
        try:
            df.write.mode("overwrite").parquet(path)
        except Exception:
            self._record(name, layer).save(release=slot)
            raise
        return CandidateTable(
            name,
            resolve_layer_database(layer),
            slot,
            path,
            self.spark.read.schema(df.schema).parquet(path),
        )

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        layer: str,
        before_publish: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> dict[str, DataFrame]:
        """Replace multiple tables, or none if any write fails. `before_publish` receives the staged DataFrames."""
        staged: list[CandidateTable] = []
        try:
            run_concurrently(
                self.spark,
                lambda name: staged.append(self.stage(tables[name], name, layer)),
                tables,
            )
            if before_publish:
                before_publish({candidate.name: candidate.rows for candidate in staged})
            if self.lease:
                self.lease.renew()
        except Exception:
            for candidate in staged:
                self._record(candidate.name, layer).save(release=candidate.slot)
            raise
        staged.sort(key=lambda candidate: list(tables).index(candidate.name))
        return dict(zip(tables, run_concurrently(self.spark, self.publish, staged)))

    def publish(self, candidate: CandidateTable, **notes: Any) -> DataFrame:
        """Switch a table to a staged candidate, saving `notes` in the same journal entry. See `Warehouse.notes`."""
        schema = candidate.rows.schema
        content = {"slot": candidate.slot, "schema": schema.json(), "notes": notes}
        self._record(candidate.name, candidate.layer).save(
            content, release=candidate.slot
        )
        return self._register_table(
            candidate.name, candidate.layer, candidate.path, schema
        )

    def hold(self, candidate: CandidateTable) -> DataFrame:
        """Register a candidate as `quarantine.<layer>_<name>_held` until the next is staged. The table is unchanged."""
        self._record(candidate.name, candidate.layer).save(release=candidate.slot)
        quarantine_name = _quarantine_table_name(candidate.name, candidate.layer)
        return self._register_table(
            quarantine_name, QUARANTINE, candidate.path, candidate.rows.schema
        )

    def notes(self, name: str, layer: str | None = None) -> Entry | None:
        """Return the notes saved when the table was last published, or None if it has never been published."""
        content = self._record(name, layer).content
        return content.get("notes", {}) if content else None

    def view_inputs(self, layer: str | None = None) -> set[str]:
        """Return the names of the tables and views that a layer's stored views depend on."""
        return {
            name
            for _, _, content in self._stored(resolve_layer_database(layer))
            for name in content.get("inputs", ())
        }

    def attach(self, name: str, layer: str | None = None) -> DataFrame:
        """Register a table or view stored by an earlier session. Needed when the catalog is not persistent."""
        content = self._record(name, layer).content
        if not content:
            raise FileNotFoundError(
                f"{table_name(name, layer)} has not been stored in {self.root}"
            )
        self._register(name, layer, content)
        return self.read_table(name, layer)

    def attach_all(self) -> None:
        """Register all stored tables, then all stored views in creation order."""
        for name, layer, content in self._stored():
            self._register(name, layer, content)

    def _stored(self, layer: str = "*") -> list[tuple[str, str, Entry]]:
        table_ids = [
            path.split("/")[-3:-1]
            for path in SharedPath(self.spark, self.root).glob(f"{layer}/*/catalog")
        ]
        entries = [
            (name, layer, content)
            for layer, name in table_ids
            if (content := self._record(name, layer).content)
        ]
        return sorted(entries, key=lambda entry: entry[2].get("created", 0))

    def _register(self, name: str, layer: str | None, content: Entry) -> None:
        if "sql" in content:
            self._register_view(name, layer, content["sql"])
        else:
            path = (
                content.get("path") or f"{self._folder(name, layer)}/{content['slot']}"
            )
            self._register_table(
                name, layer, path, StructType.fromJson(json.loads(content["schema"]))
            )

    def _register_table(
        self, name: str, layer: str | None, path: str, schema: StructType
    ) -> DataFrame:
        """Register Parquet files as an external table, so the catalog never owns the data."""
        self._create_layer(layer)
        table = table_name(name, layer)
        path = str(SharedPath(self.spark, path))
        description = DESCRIPTIONS.get(table, Description("", {}))
        if self.spark.catalog.tableExists(table) and self._can_relocate(
            table, schema, description
        ):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {{path}}", path=path)
            self.spark.catalog.refreshTable(table)
            return self.spark.table(table)
        self._unregister_table(name, layer)
        comments = {
            column: {"comment": text} for column, text in description.columns.items()
        }
        fields = [
            StructField(field.name, field.dataType, True, comments.get(field.name))
            for field in schema
        ]
        return self.spark.catalog.createTable(
            table, path, "parquet", StructType(fields), description.text
        )

    def _unregister_table(self, name: str, layer: str | None) -> None:
        """Drop an external table from the catalog. Raise for a managed table, as dropping it would delete its files."""
        table = table_name(name, layer)
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise FileExistsError(
                    f"{table} is in the catalog already and is not an external table"
                )
            self.spark.sql(f"DROP TABLE {table}")

    def _can_relocate(
        self, table: str, schema: StructType, description: Description
    ) -> bool:
        table_info = self.spark.catalog.getTable(table)
        columns = self.spark.sql(f"DESCRIBE {table}").collect()
        expected = [
            (
                field.name,
                field.dataType.simpleString(),
                description.columns.get(field.name),
            )
            for field in schema
        ]
        return (table_info.tableType, table_info.description or "", columns) == (
            "EXTERNAL",
            description.text,
            expected,
        )

    def _register_view(self, name: str, layer: str | None, sql: str) -> None:
        self._create_layer(layer)
        view = table_name(name, layer)
        if description := DESCRIPTIONS.get(view):
            columns = [
                f"{identifier(column)} COMMENT {literal(text)}"
                for column, text in description.columns.items()
            ]
            view = f"{view} ({', '.join(columns)}) COMMENT {literal(description.text)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {sql}")

    def _create_layer(self, layer: str | None) -> None:
        name = resolve_layer_database(layer)
        with self._creating_layer:
            if not self.spark.catalog.databaseExists(name):
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {{at}}",
                    at=f"{self.root}/{name}",
                )

    def _folder(self, name: str, layer: str | None) -> str:
        return f"{self.root}/{resolve_layer_database(layer)}/{_normalize_name(name)}"

    def _record(self, name: str, layer: str | None) -> _TableJournal:
        return _TableJournal(self.spark, self._folder(name, layer))
