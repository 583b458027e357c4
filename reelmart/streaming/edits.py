"""Streaming jobs on the edit log, which contains duplicate and out-of-order edits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    stack,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelmart.changes.edits import latest_edits
from reelmart.functions.values import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    time_bucket,
    utc_day,
)
from reelmart.operators.rows import union_all
from reelmart.runtime.scratch import materialize
from reelmart.schemas import FILM_ATTRIBUTES, MOVIE_UPDATES
from reelmart.sinks.incremental import (
    DELETED_COLUMN,
    update_running_totals,
    open_keyed_table,
)
from reelmart.streaming.feeds import (
    create_foreach_batch_writer,
    deduplicate_stream,
    skip_merged_batches,
)

SESSION_GAP_MINUTES = 30


class LatestFilmState:
    """Maintain the current record of every edited film.

    The state store holds each film's latest edit, including deletions, so an older edit can never restore a deleted
    film. Each film affected by a batch is upserted into or deleted from the table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType(
            [
                MOVIE_UPDATES.schema[c]
                for c in ("id", *FILM_ATTRIBUTES, "update_id", "changed_at")
            ]
        )
        self.folder = folder
        self._films = open_keyed_table(
            spark, folder, "latest_film_state", schema, ["id"]
        )

    def writers(self, edits: DataFrame) -> list[DataStreamWriter]:
        changes = latest_edits(edits.drop("received_at")).withColumnRenamed(
            "is_deleted", DELETED_COLUMN
        )
        return [
            create_foreach_batch_writer(
                changes,
                f"{self.folder}/checkpoint",
                skip_merged_batches(self._films, self._films.merge),
            )
        ]

    def read(self) -> DataFrame:
        return self._films.read()


class UpdateActivity:
    """Count edits, distinct films, deletions and edits that arrived over an hour late, per UTC edit day.

    Each edit is expanded into two fact rows for its day, one keyed by edit id and one by film id. The facts are
    deduplicated, which turns the distinct count into a sum and avoids storing a set of films per day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "edit_day date, n_edits bigint, n_films bigint, n_deletes bigint, n_late bigint"
        self.folder = folder
        self._days = open_keyed_table(
            spark, folder, "update_activity", schema, ["edit_day"], n_parts=1
        )

    def writers(self, edits: DataFrame) -> list[DataStreamWriter]:
        is_late = (
            unix_micros("received_at") - unix_micros("changed_at") > MICROS_PER_HOUR
        )
        true_lit, false_lit = lit(True), lit(False)
        stacked = stack(
            lit(2),
            "update_id",
            true_lit,
            "is_deleted",
            is_late,
            "id",
            false_lit,
            false_lit,
            false_lit,
        )
        facts = edits.select(
            utc_day("changed_at").alias("edit_day"),
            stacked.alias("subject", "edit", "delete", "late"),
        )
        return [
            create_foreach_batch_writer(
                deduplicate_stream(facts),
                f"{self.folder}/checkpoint",
                skip_merged_batches(self._days, self._count),
            )
        ]

    def read(self) -> DataFrame:
        return self._days.read()

    def _count(self, facts: DataFrame, batch_id: int) -> None:
        is_edit = col("edit")
        flags = {
            "n_edits": is_edit,
            "n_films": ~is_edit,
            "n_deletes": col("delete"),
            "n_late": col("late"),
        }
        increments = facts.select(
            "edit_day",
            *[flag.cast("bigint").alias(name) for name, flag in flags.items()],
        )
        update_running_totals(self._days, increments, batch_id)


class EditSessions:
    """Sessionize each film's edits: a gap of `gap_minutes` or more since the previous edit starts a new session.

    Without a watermark, `session_window` must emit every session in every batch. This job instead merges a batch's new
    edits with the stored sessions of their films, and writes only the sessions that are created, extended or merged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = SESSION_GAP_MINUTES
    ):
        schema = "id bigint, started_at timestamp, ended_at timestamp, n_edits bigint, n_deletes bigint"
        self.folder = folder
        self._gap = gap_minutes * MICROS_PER_MINUTE
        self._sessions = open_keyed_table(
            spark, folder, "edit_sessions", schema, ["id", "started_at"]
        )

    def writers(self, edits: DataFrame) -> list[DataStreamWriter]:
        new_edits = deduplicate_stream(
            edits.select("update_id", "id", "changed_at", "is_deleted")
        )
        return [
            create_foreach_batch_writer(
                new_edits,
                f"{self.folder}/checkpoint",
                skip_merged_batches(self._sessions, self._merge),
            )
        ]

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _merge(self, edits: DataFrame, batch_id: int) -> None:
        # Edits in the same gap-sized time bucket always share a session. Pre-aggregating them limits skew: even the
        # most edited film has at most one new interval per bucket to sort.
        buckets = edits.groupBy(
            "id", time_bucket("changed_at", self._gap).alias("slot")
        ).agg(
            F.min("changed_at").alias("started_at"),
            F.max("changed_at").alias("ended_at"),
            count("*").alias("n_edits"),
            count_if("is_deleted").alias("n_deletes"),
        )
        incoming = materialize(buckets, "edit-slots")
        intervals = union_all(
            [
                incoming,
                self._sessions.read_around(incoming).join(
                    incoming.select("id"), "id", "left_semi"
                ),
            ]
        )

        film_window = Window.partitionBy("id").orderBy("started_at", "ended_at")
        max_prior_end = F.max("ended_at").over(
            film_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            unix_micros("started_at") - unix_micros(max_prior_end) < self._gap
        )
        with_starts = intervals.withColumn(
            "opens", when(is_within_gap, None).otherwise(col("started_at"))
        )
        sessionized = with_starts.withColumn(
            "session", F.max("opens").over(film_window)
        )

        is_new = col("slot").isNotNull()
        upserts = (
            sessionized.groupBy("id", col("session").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("n_edits").alias("n_edits"),
                F.sum("n_deletes").alias("n_deletes"),
                bool_or(is_new).alias("is_touched"),
            )
            .filter("is_touched")
        )
        deletes = sessionized.filter(
            ~is_new & (col("started_at") != col("session"))
        ).select("id", "started_at")
        changes = [
            upserts.withColumn(DELETED_COLUMN, lit(False)),
            deletes.withColumn(DELETED_COLUMN, lit(True)),
        ]
        self._sessions.merge(union_all(changes), batch_id)
