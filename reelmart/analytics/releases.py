"""Time-series reports on releases.

Each report reduces releases to one row per key and date before sorting. Window partition size is therefore bounded by
the number of dates rather than the row count, even when a film or country is a hot key.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    unix_date,
    when,
    year,
)

from reelmart.functions.text import is_present, empty_to_null
from reelmart.operators.joins import lookup_join
from reelmart.operators.keys import distinct_values, first_per_key, count_by_key
from reelmart.operators.quantiles import exact_quantiles
from reelmart.operators.rows import drop_nulls

THEATRICAL, DIGITAL = "Theatrical", "Digital"
RELEASE_TYPES = (THEATRICAL, "Festival", "Limited", "Television", DIGITAL, "Disc")
WAVE_GAP_DAYS = 90
COMPETITION_WINDOW_DAYS = 7


def _filter_valid_releases(releases: DataFrame) -> DataFrame:
    """Keep releases that have a film id, a country and a date."""
    return drop_nulls(releases, ["id", "date"]).filter(is_present("country"))


def first_release_per_film(films: DataFrame, releases: DataFrame) -> DataFrame:
    """Return each film's earliest release and its `year_gap` from the year in the film table."""
    dated_releases = drop_nulls(releases, ["id", "date"]).select(
        "id", col("date").alias("release_date"), "country", "type"
    )
    sort_keys = ["release_date", isnull("country"), "country", isnull("type"), "type"]
    return (
        films.select("id", col("date").alias("film_year"))
        .join(first_per_key(dated_releases, ["id"], sort_keys), "id", "left")
        .withColumn("year_gap", year("release_date") - col("film_year"))
    )


def theatrical_to_digital_window(films: DataFrame, releases: DataFrame) -> DataFrame:
    """Count theatrical openings and those followed by a digital release by country and year, with median lag in days."""
    release_type = col("type")
    release_date = col("date")
    distinct_releases = distinct_values(
        _filter_valid_releases(releases).filter(release_type.isin(THEATRICAL, DIGITAL)),
        ["id", "country", "date", "type"],
    )
    opening_date = F.min(when(release_type == THEATRICAL, release_date)).over(
        Window.partitionBy("id", "country")
    )
    lags = (
        distinct_releases.withColumn("opening", opening_date)
        .filter(release_date >= col("opening"))
        .groupBy("id", "country", year("opening").alias("opening_year"))
        .agg(
            F.min(
                when(release_type == DIGITAL, datediff(release_date, "opening"))
            ).alias("wait")
        )
    )
    lags = lookup_join(lags, films.select("id"), ["id"])
    group_keys = ["country", "opening_year"]
    counts = lags.groupBy(*group_keys).agg(
        count("*").alias("n_openings"), count("wait").alias("n_digital")
    )
    return counts.join(
        exact_quantiles(lags, group_keys, "wait", {"median_days": 0.5}),
        group_keys,
        "left",
    )


def release_calendar(releases: DataFrame) -> DataFrame:
    """Count distinct releases by month and type, filling gaps in the monthly series with zeros."""
    release_type = col("type")
    type_conditions = {
        f"n_{name.lower()}": release_type == name for name in RELEASE_TYPES
    }
    type_conditions["n_other"] = release_type.isNull() | ~release_type.isin(
        *RELEASE_TYPES
    )
    months = (
        distinct_values(
            drop_nulls(releases, ["date"]), ["id", "country", "date", "type"]
        )
        .groupBy(trunc("date", "month").alias("month"))
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in type_conditions.items()
            ]
        )
    )
    # Explode each month to fill the gap before the next month with releases. The window has only one row per month.
    span = coalesce(
        months_between(lead("month").over(Window.orderBy("month")), "month").cast(
            "int"
        ),
        lit(1),
    )
    gap_filled = months.withColumn("span", span).withColumn(
        "step", explode(sequence(lit(0), col("span") - 1))
    )
    return gap_filled.select(
        add_months("month", col("step")).alias("month_start"),
        *[
            when(col("step") == 0, col(name)).otherwise(0).alias(name)
            for name in type_conditions
        ],
    )


def age_rating_as_of(releases: DataFrame) -> DataFrame:
    """Forward-fill `age_rating` and its effective date, `rated_on`, across release dates for each film and country."""
    daily_ratings = (
        _filter_valid_releases(releases)
        .groupBy("id", "country", "date")
        .agg(F.max(empty_to_null("rating")).alias("given"))
    )
    as_of_window = Window.partitionBy("id", "country").orderBy("date")
    return daily_ratings.select(
        "id",
        "country",
        "date",
        last("given", ignorenulls=True).over(as_of_window).alias("age_rating"),
        F.max(when(col("given").isNotNull(), col("date")))
        .over(as_of_window)
        .alias("rated_on"),
    )


def release_waves(
    films: DataFrame, releases: DataFrame, gap_days: int = WAVE_GAP_DAYS
) -> DataFrame:
    """Sessionize each film's releases into waves. A gap of more than `gap_days` starts a new wave."""
    dated_releases = drop_nulls(releases, ["id", "date"]).select(
        "id", "date", empty_to_null("country").alias("country")
    )
    film_window = Window.partitionBy("id").orderBy("date")
    waves_by_date = (
        distinct_values(dated_releases, ["id", "date"])
        .join(films.select("id"), "id")
        .withColumn("pause", datediff("date", lag("date").over(film_window)))
        .select(
            "id",
            "date",
            (count_if(col("pause") > gap_days).over(film_window) + 1)
            .cast("int")
            .alias("wave_no"),
        )
    )
    return (
        lookup_join(dated_releases, waves_by_date, ["id", "date"])
        .groupBy("id", "wave_no")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_distinct("date").alias("n_days"),
            count_distinct("country").alias("n_countries"),
        )
    )


def release_competition(
    releases: DataFrame, days: int = COMPETITION_WINDOW_DAYS
) -> DataFrame:
    """For each theatrical opening, count other films' openings in its country within `days` days and on the same day.

    To avoid a self-join, this takes a rolling sum of each country's daily opening counts and subtracts the film's own
    openings.
    """
    openings = distinct_values(
        _filter_valid_releases(releases).filter(col("type") == THEATRICAL),
        ["id", "country", "date"],
    )

    def build_range_window(*keys: str) -> WindowSpec:
        return (
            Window.partitionBy(*keys)
            .orderBy(unix_date("date"))
            .rangeBetween(-days, days)
        )

    daily_counts = count_by_key(openings, ["country", "date"], "n_day")
    rolling_counts = daily_counts.withColumn(
        "n_near", F.sum("n_day").over(build_range_window("country"))
    )
    return lookup_join(openings, rolling_counts, ["country", "date"]).select(
        *openings.columns,
        (col("n_near") - count("*").over(build_range_window("id", "country"))).alias(
            "n_rivals"
        ),
        (col("n_day") - 1).alias("n_same_day"),
    )
