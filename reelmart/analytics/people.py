"""Reports on cast and crew. `credits` holds the distinct (id, name) actor rows for the cleaned films."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from reelmart.functions.text import is_present, empty_to_null
from reelmart.functions.values import decade_of, rating_or_null
from reelmart.operators.joins import UNCOUNTED, HotKeys, lookup_join
from reelmart.operators.keys import first_per_key, count_by_key
from reelmart.operators.pairs import find_cooccurring_pairs
from reelmart.operators.rows import drop_nulls, union_with_source_label
from reelmart.operators.windows import with_row_number
from reelmart.runtime.scratch import materialize

CAST, CREW = "cast", "crew"
MIN_SHARED_FILMS = 3
# 2^14 registers: at most 16 kB per year, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def actor_careers(credits: DataFrame) -> DataFrame:
    """Compute each actor's film count, active years, longest streak of consecutive years and longest gap.

    Credits are pre-aggregated by year, so even the largest window partition has only one row per year.
    """
    actor_window = Window.partitionBy("name").orderBy("date")
    year = col("date")
    actor_years = count_by_key(credits, ["name", "date"], "n").withColumn(
        "idle", year - lag(year).over(actor_window) - 1
    )
    streak_start = F.max(when(~col("idle").eqNullSafe(0), year)).over(actor_window)
    return (
        actor_years.withColumn("run", year - streak_start + 1)
        .groupBy("name")
        .agg(
            F.sum("n").alias("n_films"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            count("*").cast("int").alias("n_active_years"),
            F.max("run").alias("longest_run"),
            coalesce(F.max("idle"), lit(0)).alias("longest_break"),
        )
    )


def costar_pairs(credits: DataFrame, min_films: int = MIN_SHARED_FILMS) -> DataFrame:
    """Find actor pairs that share at least `min_films` films, with the years of their first and last shared film."""
    year_aggregates = F.min("date").alias("first_year"), F.max("date").alias(
        "last_year"
    )
    pairs = find_cooccurring_pairs(
        materialize(credits, "credits"), None, "id", "name", min_films, *year_aggregates
    )
    return pairs.withColumnsRenamed(
        {"member_a": "name_a", "member_b": "name_b", "n_shared": "n_films"}
    )


def director_actor_partnerships(
    director_credits: DataFrame, credits: DataFrame, min_films: int = MIN_SHARED_FILMS
) -> DataFrame:
    """Find frequent director-actor pairs, with their share of the director's films and those films' mean rating.

    `director_credits` holds the distinct (id, name) director rows for the cleaned films, with each film's `rating`.
    """
    director_credits = materialize(director_credits, "directed")
    director_counts = count_by_key(director_credits, ["name"], "n_directed").filter(
        col("n_directed") >= min_films
    )
    candidates = materialize(
        lookup_join(director_credits, director_counts, ["name"]), "regulars"
    )
    cast = materialize(credits, "credits")
    aggregates = avg(rating_or_null()).alias("avg_rating"), F.max("n_directed").alias(
        "n_directed"
    )
    return find_cooccurring_pairs(
        candidates, cast, "id", "name", min_films, *aggregates, n_groups="n_directed"
    ).select(
        col("member_a").alias("director"),
        col("member_b").alias("actor"),
        col("n_shared").alias("n_films"),
        (col("n_shared") / col("n_directed")).alias("director_share"),
        "avg_rating",
    )


def union_credits(actors: DataFrame, crew: DataFrame) -> DataFrame:
    """Union cast and crew rows that have a film id and a name into `credit_type`, `id`, `name` and any crew `role`."""
    all_credits = union_with_source_label(
        {CAST: actors, CREW: crew.withColumn("role", empty_to_null("role"))},
        "credit_type",
    )
    return all_credits.filter(col("id").isNotNull() & is_present("name"))


def people_dimension(credits: DataFrame, count_column: str | None = None) -> DataFrame:
    """Build the people dimension: one row per name, keyed from 1 in name order, with film counts and main role.

    `credits` is the deduplicated output of `union_credits`. If `count_column` is given, an extra column with that
    name holds each person's credit count.
    """
    # Only crew can have multiple credits per film, so cast credits are counted without grouping by film id.
    tagged_credits = credits.withColumn(
        "crewed", when(col("credit_type") == CREW, col("id"))
    )
    film_counts = (
        count_by_key(tagged_credits, ["name", "crewed"], "n")
        .groupBy("name")
        .agg(
            F.sum(when(isnull("crewed"), col("n")).otherwise(0)).alias("n_acted"),
            count("crewed").alias("n_crewed"),
            *([F.sum("n").alias(count_column)] if count_column else []),
        )
    )
    role_counts = count_by_key(drop_nulls(credits, ["role"]), ["name", "role"], "n")
    main_roles = first_per_key(role_counts, ["name"], [-col("n"), "role"]).select(
        "name", col("role").alias("main_role")
    )
    people = film_counts.join(main_roles, "name", "left")
    return with_row_number(people, ["name"], "person_key").select(
        "person_key", *people.columns
    )


def keyed_credits(
    credits: DataFrame, people: DataFrame, hot: HotKeys = UNCOUNTED
) -> DataFrame:
    """Replace each credit's name with its `person_key`. Names are counted to detect hot keys unless `hot` is given."""
    joined = lookup_join(
        credits, people.select("name", "person_key"), ["name"], hot=hot
    )
    return joined.select("id", "person_key", "credit_type", "role")


def yearly_actor_sketches(credits: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of credited names for each year. Duplicate credits do not affect the result."""
    return credits.groupBy("date").agg(
        hll_sketch_agg("name", SKETCH_PRECISION).alias("sketch")
    )


def actors_in_span(sketches: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return a single row with the approximate distinct actor count for an inclusive year range."""
    sketches_in_range = sketches.filter(col("date").between(first_year, last_year))
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_actors")
    )


def actors_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct actor counts per year, per decade and overall."""
    starts = {
        "year": col("date"),
        "decade": decade_of(),
        "total": lit(None).cast("int"),
    }
    periods = [
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in starts.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "sketch")
        .groupBy("level", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_actors"))
    )
