"""A film table that merges batches of edits, and marts that are incrementally maintained from a table's changes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from reelmart.changes.edits import EDIT_ORDER, latest_edits
from reelmart.models.staging import stg_movies
from reelmart.schemas import FILM_ATTRIBUTES, MOVIE_UPDATES
from reelmart.sinks.incremental import KeyedTable, LiveView, update_running_totals
from reelmart.sinks.warehouse import Warehouse


class FilmTable:
    """A table of films that tracks the last edit applied to each, exposed in the catalog as `live.<name>`.

    Deleted films are kept as tombstones so that a late-arriving older edit cannot restore them. Only edits newer than
    the stored one are applied, so batches are idempotent and may arrive in any order.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        attributes: tuple[str, ...] = FILM_ATTRIBUTES,
    ):
        self._view = LiveView(
            warehouse,
            name,
            ["id", *attributes, "changed_at AS updated_at"],
            "NOT is_deleted",
        )
        schema = StructType(
            [
                MOVIE_UPDATES.schema[name]
                for name in ("id", *attributes, *EDIT_ORDER, "is_deleted")
            ]
        )
        self.table = KeyedTable(
            warehouse.spark, self._view.folder, schema, ["id"], self._view
        )

    def start_from(self, movies: DataFrame) -> None:
        """Load `movies` as the initial snapshot, unless the table already exists."""
        if self.table.last_batch < 0:
            self.table.load(
                movies.withColumn("is_deleted", lit(False)).to(self.table.schema)
            )

    def apply(self, edits: DataFrame) -> None:
        """Merge a batch of edits. Each film's latest edit upserts or deletes it, replacing all rows with its id."""
        edited_films = self.table.read_around(edits).filter(
            col("update_id").isNotNull()
        )
        last_applied = edited_films.select("id", struct(*EDIT_ORDER).alias("last"))
        is_newer = col("last").isNull() | (struct(*EDIT_ORDER) > col("last"))
        incoming_edits = latest_edits(edits.select(*self.table.schema.names))
        self.table.merge(
            incoming_edits.join(last_applied, "id", "left").filter(is_newer)
        )

    def read(self) -> DataFrame:
        """Return the current films. `updated_at` is null for films that were never edited."""
        return self._view.of(self.table.read())


class IncrementalMart:
    """Film counts and lengths grouped by `keys`, incrementally maintained from a keyed table of films.

    Each batch subtracts its removed rows and adds its inserted rows, so only the affected groups are written.
    `counted` is the predicate that selects which source rows to aggregate.
    """

    def __init__(
        self, view: LiveView, films: KeyedTable, keys: list[str], counted: Column
    ):
        self._view = view
        self._films = films
        self._counted = counted
        schema = StructType([films.schema[key] for key in keys])
        for measure in ("cnt_movies", "total_length_min", "cnt_movies_w_length"):
            schema.add(measure, "long")
        self.totals = KeyedTable(
            view.warehouse.spark, view.folder, schema, keys, view, n_parts=1
        )

    @contextmanager
    def following(self) -> Iterator[None]:
        """Sync the mart before and after a single batch is applied to the film table.

        The first sync recovers from an interruption between the two tables' commits.
        """
        self._catch_up()
        yield
        self._catch_up()

    def read(self) -> DataFrame:
        return self._view.of(self.totals.read())

    def _catch_up(self) -> None:
        batch_id = self._films.last_batch
        if self.totals.last_batch < batch_id:
            sign = col("sign").cast("long")
            length_min = col("minute")
            deltas = (
                self._films.last_change()
                .filter(self._counted)
                .select(
                    *self.totals.keys,
                    sign.alias("cnt_movies"),
                    (sign * length_min).alias("total_length_min"),
                    when(length_min.isNotNull(), sign).alias("cnt_movies_w_length"),
                )
            )
            update_running_totals(self.totals, deltas, batch_id)


class YearlyMart:
    """The yearly mart under edits, as `live.yearly_mart`.

    It keeps just the year and length of the staged films. The rows that staging dropped need not be kept, because an
    edit replaces all rows of its id.
    """

    def __init__(self, warehouse: Warehouse):
        self.films = FilmTable(warehouse, "yearly_mart_films", ("date", "minute"))
        is_staged = ~col("is_deleted") & col("date").isNotNull()
        columns = [
            "date",
            "cnt_movies",
            "try_divide(total_length_min, cnt_movies_w_length) AS avg_length_min",
        ]
        self.mart = IncrementalMart(
            LiveView(warehouse, "yearly_mart", columns),
            self.films.table,
            ["date"],
            is_staged,
        )

    def start_from(self, movies: DataFrame) -> None:
        with self.mart.following():
            self.films.start_from(stg_movies(movies.select("id", "date", "minute")))

    def apply(self, edits: DataFrame) -> None:
        with self.mart.following():
            self.films.apply(edits)

    def read(self) -> DataFrame:
        return self.mart.read()
