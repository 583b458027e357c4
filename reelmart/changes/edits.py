"""Transformations of the film edit log. Edits are applied in event-time order, not arrival order."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, trunc, when

from reelmart.functions.values import MICROS_PER_HOUR, time_bucket, utc_day
from reelmart.models.staging import stg_movies
from reelmart.operators.joins import lookup_join
from reelmart.operators.keys import last_per_key
from reelmart.operators.windows import (
    following,
    apply_sliced_window,
    sliced_lag,
    running_sum,
)
from reelmart.runtime.scratch import materialize
from reelmart.schemas import FILM_ATTRIBUTES

EDIT_ORDER = ("changed_at", "update_id")
TRACKED_ATTRIBUTES = ("name", "date", "minute")


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each film. Also supports streaming DataFrames."""
    return last_per_key(edits, ["id"], EDIT_ORDER)


def monthly_batches(edits: DataFrame) -> dict[date, DataFrame]:
    """Split edits by UTC arrival month, oldest first. Each batch's range filter is pushed down to the scan."""
    months = edits.select(
        trunc(utc_day("received_at"), "month").alias("month")
    ).distinct()
    batches = {}
    for month in sorted(row.month for row in months.collect()):
        start = datetime(month.year, month.month, 1, tzinfo=UTC)
        end = (start + timedelta(days=31)).replace(day=1)
        batches[month] = edits.filter(
            (col("received_at") >= start) & (col("received_at") < end)
        )
    return batches


def film_history(edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each film's title, year and length, with one row per version.

    A version is valid from its edit until the next version or deletion. Windows are sliced by hour so that a heavily
    edited film does not skew a single task.
    """
    changed_at = col("changed_at")
    hour_bucket = time_bucket("changed_at", MICROS_PER_HOUR)
    # Attribute values on deletes are meaningless, so null them out to make all deletes compare equal.
    state = struct(
        "is_deleted",
        *[when(~col("is_deleted"), col(c)).alias(c) for c in TRACKED_ATTRIBUTES]
    )
    states = last_per_key(
        edits.select("id", *EDIT_ORDER, state.alias("state")),
        ["id", "changed_at"],
        ["update_id"],
    )
    with_previous = apply_sliced_window(
        states, ["id"], changed_at, hour_bucket, before=sliced_lag(col("state"))
    )
    changes = with_previous.filter(~col("state").eqNullSafe(col("before"))).select(
        "id", "changed_at", "state.*"
    )

    is_new_version = (~col("is_deleted")).cast("int")
    versions = apply_sliced_window(
        materialize(changes, "turns"),
        ["id"],
        changed_at,
        hour_bucket,
        version_no=running_sum(is_new_version),
        valid_to=following(changed_at),
    )
    return versions.filter(~col("is_deleted")).select(
        "id",
        col("version_no").cast("int"),
        *TRACKED_ATTRIBUTES,
        changed_at.alias("valid_from"),
        "valid_to"
    )


def change_report(movies: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the staged films that the edits add, remove or change, with `changed_columns` set for changed films.

    Staging handles each id independently, so only edited ids are staged and compared instead of two full snapshots.
    """
    attributes = struct(*FILM_ATTRIBUTES)
    edited_movies = lookup_join(
        movies, edits.select("id").distinct(), ["id"], "left_semi"
    )
    before = stg_movies(edited_movies).select("id", attributes.alias("old"))
    is_staged = ~col("is_deleted") & col("date").isNotNull()
    after = latest_edits(edits).select("id", when(is_staged, attributes).alias("new"))

    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",", *[when(~old[name].eqNullSafe(new[name]), name) for name in FILM_ATTRIBUTES]
    )
    return (
        after.join(before, "id", "left")
        .filter(~old.eqNullSafe(new))
        .select(
            "id",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
        )
    )
