"""Entity resolution for people. The catalogue has only names, which vary in spelling and are not unique.

Spellings that normalize to the same text are treated as one name. Its credits are assigned to people using three kinds
of evidence:

- `colleagues`: two films under a name belong to the same person if a colleague worked on both. Each connected cluster
  of films (`circle`) is one person, which separates namesakes even when their careers overlap.
- `era`: an unclustered film is assigned to the person with that name who was active closest in time, within
  `MAX_GAP_YEARS`. The remaining films are sessionized by year: a longer gap starts a new person.
- `name`: a credit with no year is assigned to the person with the largest cluster, or else to the earliest person.

Each name is resolved within the task that holds its credits. A name with too many credits for one task is salted by
film id, and aggregates across all its parts supply the information that a single part lacks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelmart.functions.text import normalize_text, is_present
from reelmart.learning.circles import cluster_colocated_mentions
from reelmart.operators.components import connected_components
from reelmart.operators.joins import (
    MaterializedLookup,
    get_pair_skew_threshold,
    expanding_join,
    find_hot_keys,
    join_in_tiles,
    lookup_join,
    with_task_count,
)
from reelmart.operators.keys import count_by_key
from reelmart.operators.rows import drop_nulls, union_all
from reelmart.operators.windows import materialize_with_dense_ids
from reelmart.runtime.scratch import materialize, materialize_measured
from reelmart.runtime.sizing import get_sort_partition_count

MAX_GAP_YEARS = 20
# A name that is active for longer than this belongs to several people, so it is ignored as colleague evidence.
MAX_CAREER_YEARS = 60


def resolve_people(
    credits: DataFrame,
    films: DataFrame,
    max_silence: int = MAX_GAP_YEARS,
    max_career_years: int = MAX_CAREER_YEARS,
) -> DataFrame:
    """Return each distinct credit with a `person_id`, the most frequent spelling as `person_name`, and the `evidence`.

    `credits` has `id`, `name` and any other columns; `films` maps each id to its year in `date`. `person_id` hashes the
    normalized name and the person's first film or year, so it is stable across runs as long as those are unchanged.
    """
    keyed_credits = _partition_credits_by_name(credits, films)
    clustered = materialize(
        _cluster_mentions(
            drop_nulls(keyed_credits.filter("is_mention"), ["date"]), max_career_years
        ),
        "circles",
    )

    # Context rows have a null `name` and only supply cluster and year information to the credits in their part.
    salted_credits = keyed_credits.filter(col("n_parts") > 1)
    part_counts = MaterializedLookup(
        salted_credits.select("name_key", "n_parts").distinct()
    )
    context_rows = (
        clustered.join(part_counts.rows, "name_key", "left")
        .withColumn("part", _part())
        .drop("n_parts")
    )
    if part_counts.n_rows:
        years = salted_credits.join(
            clustered.join(part_counts.rows, "name_key", "left_semi"),
            ["name_key", "id"],
            "left",
        )
        years = years.groupBy("name_key", "n_parts", "date").agg(
            F.min("circle").alias("circle")
        )
        all_parts = explode(sequence(lit(0), col("n_parts") - 1))
        context_rows = union_all(
            [context_rows, years.withColumn("part", all_parts).drop("n_parts")]
        )
    combined = union_all(
        [
            keyed_credits.select(
                *credits.columns, "date", "name_key", "part", "respelled"
            ),
            context_rows,
        ]
    )
    combined = combined.repartition(
        get_sort_partition_count(keyed_credits), "name_key", "part"
    )

    film_cluster = F.min("circle").over(Window.partitionBy("name_key", "part", "id"))
    combined = combined.withColumn(
        "circle", when(isnull("id"), col("circle")).otherwise(film_cluster)
    )
    combined = _with_fallback_person(
        combined.filter(isnotnull("name") | isnotnull("date")), max_silence
    )
    person = coalesce("circle.person", "bearer")
    evidence = (
        when(isnotnull("circle"), "colleagues")
        .when(isnotnull("date"), "era")
        .otherwise("name")
    )
    return drop_nulls(combined, ["name"]).select(
        *credits.columns,
        md5(concat_ws(":", person, normalize_text("name"))).alias("person_id"),
        coalesce("respelled", "name").alias("person_name"),
        evidence.alias("evidence"),
    )


def build_colleague_edges(mentions: DataFrame, name_filter: str = "true") -> DataFrame:
    """Build edges (a, b) that connect two mentions of a name if their films share a colleague flagged `is_telling`.

    Only names matching the SQL predicate `name_filter` are linked. It must match every name in a skewed film.
    """
    name_pairs, film_pairs = (
        materialize(df, "meetings") for df in meetings(mentions, name_filter)
    )
    pair_keys = ["name_key", "colleague"]
    repeated_pairs = (
        name_pairs.groupBy(*pair_keys)
        .agg(F.min("a").alias("b"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    shared_name_counts = (
        film_pairs.groupBy("id", "other_id")
        .agg(count_if("is_telling").alias("n"))
        .filter(col("n") > 0)
    )
    film_pair_edges = lookup_join(
        film_pairs, shared_name_counts, ["id", "other_id"]
    ).filter("n > int(is_telling)")
    return union_all(
        edges.select("a", "b")
        for edges in (
            lookup_join(name_pairs, repeated_pairs, pair_keys),
            film_pair_edges,
        )
    )


def meetings(
    mentions: DataFrame, name_filter: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Return two co-occurrence tables, pairing mention `a` with a `colleague` or with a mention `b` of the same name.

    Pairing all names in a skewed film would be quadratic, so those names are paired with their own other films instead,
    unless a name's film count exceeds the mean size of its skewed films. Either way, when two names share two films,
    one of the tables contains both halves of that co-occurrence.
    """
    skewed_films = MaterializedLookup(
        count_by_key(mentions, ["id"], "size").filter(
            col("size") > get_pair_skew_threshold(mentions)
        )
    ).rows
    unskewed = mentions.join(skewed_films, "id", "left_anti")
    skewed = materialize(mentions.join(skewed_films, "id"), "crowds")
    filmographies = materialize(
        mentions.join(skewed.select("name_key"), "name_key", "left_semi"), "careers"
    )
    mean_sizes = skewed.groupBy("name_key").agg(avg("size").alias("size"))
    name_stats = mean_sizes.join(count_by_key(filmographies, ["name_key"]), "name_key")
    hot_names = MaterializedLookup(
        name_stats.filter(col("n_rows") > col("size")).select("name_key")
    )
    cold_mentions = skewed.join(hot_names.rows, "name_key", "left_anti")

    def join_colleagues(
        join_fn: Callable[..., DataFrame],
        left: DataFrame,
        right: DataFrame,
        on: str | list[str],
    ) -> DataFrame:
        colleagues = right.filter("is_telling").select(
            "id", col("name_key").alias("colleague")
        )
        return join_fn(
            left.select("id", "name_key", col("mention").alias("a")), colleagues, on
        )

    name_pairs = [
        join_colleagues(expanding_join, unskewed.filter(name_filter), unskewed, ["id"])
    ]
    if hot_names.n_rows:
        hot_mentions = skewed.join(hot_names.rows, "name_key")
        name_pairs += [
            join_colleagues(join_in_tiles, hot_mentions, skewed, "id"),
            join_colleagues(join_in_tiles, cold_mentions, hot_mentions, "id"),
        ]
    other_mentions = filmographies.select(
        "name_key", col("id").alias("other_id"), col("mention").alias("b")
    )
    film_pairs = join_in_tiles(
        cold_mentions.withColumnRenamed("mention", "a").drop("size"),
        other_mentions,
        "name_key",
    )
    return union_all(name_pairs).filter("name_key != colleague").drop(
        "id"
    ), film_pairs.filter("id != other_id")


def _part() -> Column:
    return pmod(xxhash64("id"), coalesce("n_parts", lit(1))).cast("int")


def _partition_credits_by_name(credits: DataFrame, films: DataFrame) -> DataFrame:
    """Deduplicate credits and partition them by name, adding `date`, `name_key` and a salt (`part` of `n_parts`).

    `is_mention` flags one credit per name and film. `span` is the name's range of years, and `is_regular` flags names
    that are salted or have at least two dated films. `respelled` is the name's most frequent spelling, or null if the
    credit already uses it.
    """
    columns = [*credits.columns, "date"]
    normalized_name = normalize_text("name")
    hashed = credits.withColumn("_hash", F.hash(normalized_name))
    dated = lookup_join(credits, films.select("id", "date"), ["id"], "left").withColumn(
        "_hash", F.hash(normalized_name)
    )
    partitioned = with_task_count(
        dated, find_hot_keys(hashed, ["_hash"]), ["_hash"]
    ).withColumnRenamed("_n_tasks", "n_parts")
    partitioned = partitioned.withColumn("part", _part()).repartition(
        get_sort_partition_count(credits), "_hash", "part"
    )
    credit_counts = count_by_key(
        partitioned, ["_hash", "part", "n_parts", *columns]
    ).withColumn("folded", normalized_name)

    keys = ["_hash", "part", "folded"]
    name_window = Window.partitionBy(*keys)
    spelling_window = Window.partitionBy(*keys, "name")
    annotation_columns = {
        "n_spelled": F.sum("n_rows").over(spelling_window),
        "is_mention": row_number().over(
            Window.partitionBy(*keys, "id", "date").orderBy("name")
        )
        == 1,
    }
    annotated = credit_counts.withColumns(annotation_columns).withColumn(
        "name_key", monotonically_increasing_id()
    )
    canonical_name = min_by("name", struct(-col("n_spelled"), "name"))
    summary_columns = {
        "name_key": F.min("name_key").over(name_window),
        "respelled": nullif(canonical_name.over(name_window), col("name")),
        "span": F.max("date").over(name_window) - F.min("date").over(name_window),
        "is_regular": (
            count(when(col("is_mention"), col("date"))).over(name_window) > 1
        )
        | (col("n_parts") > 1),
    }
    summarized = annotated.withColumns(summary_columns).filter(is_present("folded"))
    summarized = summarized.withColumn(
        "cut_name", when(col("n_parts") > 1, col("folded"))
    )
    keyed_credits = materialize_with_dense_ids(
        summarized.drop("_hash", "folded", "n_spelled"), "name_key", "credits"
    )

    name_aggs = (
        F.min("name_key").alias("name_key"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    salted_credits = drop_nulls(keyed_credits, ["cut_name"]).withColumns(
        {"first": col("date"), "last": col("date")}
    )
    spellings = salted_credits.groupBy("cut_name", "name").agg(
        F.sum("n_rows").alias("n_spelled"), *name_aggs
    )
    merged_stats = MaterializedLookup(
        spellings.groupBy("cut_name").agg(
            struct(canonical_name.alias("usual"), *name_aggs).alias("whole")
        )
    )
    if not merged_stats.n_rows:
        return keyed_credits
    merged_columns = {
        "name_key": coalesce("whole.name_key", "name_key"),
        "respelled": nullif(coalesce("whole.usual", "respelled"), col("name")),
        "span": coalesce(col("whole.last") - col("whole.first"), "span"),
    }
    return (
        keyed_credits.join(merged_stats.rows, "cut_name", "left")
        .withColumns(merged_columns)
        .drop("whole")
    )


def _cluster_mentions(mentions: DataFrame, max_career_years: int) -> DataFrame:
    """Return each clustered (name_key, id) with a `circle` struct that holds its `person` and sorts largest first.

    Names that are salted or appear in a skewed film are flagged `scattered` and clustered across tasks.
    """
    is_informative = (col("span") <= max_career_years).alias("is_telling")
    recurring = mentions.filter("is_regular").select(
        "id", "name_key", "n_parts", is_informative
    )
    size = col("size")
    skew_threshold = get_pair_skew_threshold(mentions)
    n_pairs = F.sum(when(size <= skew_threshold, size * size))
    film_sizes, metrics = materialize_measured(
        count_by_key(recurring, ["id"], "size"), "sizes", n_meetings=n_pairs
    )
    skewed_films = MaterializedLookup(
        film_sizes.filter(size > skew_threshold).select("id")
    ).rows
    skewed_mentions = union_all(
        [
            recurring.filter(col("n_parts") > 1),
            recurring.join(skewed_films, "id", "left_semi"),
        ]
    )
    distributed_names = MaterializedLookup(
        skewed_mentions.select("name_key", lit(True).alias("scattered")).distinct()
    )
    recurring = (
        recurring.drop("n_parts")
        .join(distributed_names.rows, "name_key", "left")
        .fillna(False, ["scattered"])
    )

    members = cluster_colocated_mentions(
        recurring.join(skewed_films, "id", "left_anti"), metrics["n_meetings"] or 0
    )
    if distributed_names.n_rows:
        members = union_all([members, _cluster_distributed_mentions(recurring)])
    cluster = struct(
        (-size).alias("rank"), concat(lit("film "), "first").alias("person")
    )
    return members.select("name_key", "id", cluster.alias("circle"))


def _cluster_distributed_mentions(recurring_mentions: DataFrame) -> DataFrame:
    """Return each clustered (name_key, id) of the `scattered` names, with its cluster's `size` and `first` film."""
    film_credits = MaterializedLookup(
        recurring_mentions.filter("scattered").select("id").distinct()
    ).attach_to(recurring_mentions, ["id"])
    mentions = materialize(
        film_credits.withColumn("mention", monotonically_increasing_id()), "mentions"
    )
    edges = materialize(
        build_colleague_edges(mentions, "scattered").distinct(), "links"
    )
    labels = connected_components(edges).toDF("mention", "label")
    members = materialize(
        mentions.filter("scattered").join(labels, "mention"), "members"
    )
    clusters = members.groupBy("label").agg(
        count("*").alias("size"), F.min("id").alias("first")
    )
    return lookup_join(members, clusters, ["label"]).select(
        "name_key", "id", "size", "first"
    )


def _with_fallback_person(df: DataFrame, max_silence: int) -> DataFrame:
    """Add `bearer`, the person for unclustered films of each name and year. Each part needs all its name's years."""
    year = col("date")
    name_window = Window.partitionBy("name_key", "part")
    asc_window = name_window.orderBy(year)
    desc_window = name_window.orderBy(year.desc())
    with_top_cluster = df.withColumn(
        "leading", F.min("circle").over(asc_window.rangeBetween(0, 0))
    )

    def match_within_max_gap(activity: Column) -> Column:
        distance = F.abs(year - activity["date"])
        return when(
            distance <= max_silence,
            struct(distance.alias("distance"), activity["leading"].alias("circle")),
        )

    last_active = last(
        when(isnotnull("leading"), struct("date", "leading")), ignorenulls=True
    )
    nearest = least(
        match_within_max_gap(last_active.over(asc_window)),
        match_within_max_gap(last_active.over(desc_window)),
    )
    with_nearest = with_top_cluster.withColumn("nearest", nearest["circle"]["person"])

    unmatched_year = when(isnull("nearest"), year)
    era_start = when(
        unmatched_year - lag(unmatched_year).over(asc_window) <= max_silence, None
    ).otherwise(unmatched_year)
    era = when(year.isNull(), F.min("opens_era").over(name_window)).otherwise(
        F.max("opens_era").over(asc_window)
    )
    largest_cluster_person = when(
        year.isNull(), F.min("circle").over(name_window)["person"]
    )
    fallback_person = coalesce(
        "nearest", largest_cluster_person, concat(lit("year "), era)
    )
    return with_nearest.withColumn("opens_era", era_start).withColumn(
        "bearer", fallback_person
    )
