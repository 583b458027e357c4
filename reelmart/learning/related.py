"""Top-k similarity search for related films, based on shared features.

Features are weighted by inverse document frequency (IDF), and a pair of films scores the total weight of all their
shared features, however frequent. Ties are broken by higher rating, then by lower id.

The search is exact. Each film's features are sorted from most to least frequent. For each feature, films are compared
on their prefixes: that feature and all those before it. A pair therefore gets its full score under its rarest shared
feature and a partial score under the others. Rare features are processed in a first pass and the rest in a second. Two
kinds of comparison are pruned because they cannot change the result:

- A query is skipped if the total weight of its prefix is below the film's k-th best score so far.
- Films with identical prefixes score the same, so only the first k + 1 in tie-break order are candidates; one of them
  may be the query film itself.

The remaining comparisons are split into tiles as large as a task can hold, so a prefix is shuffled only once unless its
feature has more films than fit in a tile. Each prefix returns at most k matches.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelmart.functions.values import decade_of, rating_or_null
from reelmart.learning.related_tails import (
    SIDE_COUNTS_SCHEMA,
    count_sides,
    assign_tiles_to_buckets,
    iter_film_batches,
)
from reelmart.learning.related_tiles import (
    TOP_MATCHES_SCHEMA,
    top_k_in_tiles,
    top_k_matches,
    bucket_matches_by_film,
)
from reelmart.learning.traits import to_distinct_features, hash_label_set, union_labels
from reelmart.models.catalogue import Catalogue
from reelmart.models.staging import select_valid_labels
from reelmart.operators.joins import MaterializedLookup, find_hot_keys, with_task_count
from reelmart.operators.packets import (
    PACKET_SCHEMA,
    apply_to_bundles,
    serialize_packets,
)
from reelmart.operators.rows import drop_nulls
from reelmart.operators.windows import materialize_with_dense_ids
from reelmart.runtime.scratch import (
    materialize,
    materialize_if_large,
    materialize_measured,
    scratch_scope,
)
from reelmart.runtime.sizing import (
    partitions_for,
    get_sort_partition_count,
    rows_per_task,
)

N_RELATED = 10
# Tuning parameters that do not affect results: the maximum films per feature in the first pass, the tile side length
# and the prefixes per bucket (both as multiples of the rows per task), and the number of buckets per task.
_FIRST_PASS_FILMS = 32
_BAND_SIZE = 4
_BUNDLE_SIZE = 3
_BUNDLES_PER_TASK = 4
# Weights are fixed-point integers, so that sums and ties do not depend on the order of addition.
_WEIGHT_SCALE = 1_000_000


def build_film_features(catalogue: Catalogue, distinct: bool = True) -> DataFrame:
    """Build similarity features: people, studios, genres, themes, the genre and theme set, and genre set by decade.

    `related_films` ignores duplicate rows, so its input can be built with `distinct=False` to avoid a shuffle.
    """
    genres = select_valid_labels(catalogue["genres"], "genre")
    themes = select_valid_labels(catalogue["themes"], "theme")
    dated_genre_sets = hash_label_set(genres).join(catalogue.films("date"), "id")
    features = union_labels(
        cast=select_valid_labels(catalogue["actors"], "name"),
        crew=select_valid_labels(catalogue["crew"], "name"),
        studio=select_valid_labels(catalogue["studios"], "studio"),
        genre=genres,
        theme=themes,
        style=materialize_if_large(
            hash_label_set(to_distinct_features(genre=genres, theme=themes)), "styles"
        ),
        period=materialize_if_large(
            dated_genre_sets.select(
                "id", concat_ws(" ", "value", decade_of()).alias("value")
            )
        ),
    )
    return features.distinct() if distinct else features


def related_films(
    films: DataFrame, features: DataFrame, k: int = N_RELATED
) -> DataFrame:
    """Return each film's top `k` matches as `id`, `place`, `related_id`, `score` and `n_shared_traits`.

    `films` has `id` and `rating`. A film gets fewer than `k` rows only if fewer films share a feature with it.
    """
    with scratch_scope(films.sparkSession) as keep_result:
        films = films.select(
            col("id").cast("long"), rating_or_null().cast("double").alias("rating")
        )
        films, metrics = materialize_measured(films, "films")
        n_films = metrics["n_rows"]
        task_rows = rows_per_task(films.sparkSession)
        profiles = _build_film_profiles(
            films, _build_inverted_index(films, features), n_films
        )
        profile_aggs = {
            "n_tails": F.sum(size("traits")),
            "lightest": F.min(col("traits")[0]["weight"]),
        }
        profiles, metrics = materialize_measured(profiles, "profiles", **profile_aggs)
        min_tasks = (metrics["n_tails"] or 0) // (
            task_rows * _BUNDLE_SIZE * _BUNDLES_PER_TASK
        )
        n_tasks = max(partitions_for(profiles), min_tasks)
        tile_size = _BAND_SIZE * task_rows
        rare_weight, hot_weight = (
            math.floor(math.log1p(n_films / n) * _WEIGHT_SCALE)
            for n in (_FIRST_PASS_FILMS, tile_size)
        )

        def find_matches(film_profiles: DataFrame, min_weight: int) -> DataFrame:
            grids = (
                _plan_tile_grids(film_profiles, min_weight, hot_weight, tile_size, k)
                if min_weight <= hot_weight
                else {}
            )
            return _find_candidate_matches(film_profiles, min_weight, grids, n_tasks, k)

        top_matches = materialize(
            _select_top_k(
                find_matches(profiles.withColumn("bar", lit(1)), rare_weight),
                n_tasks,
                k,
            ),
            "best",
        )
        score_thresholds = top_matches.filter(col("place") == k).select(
            "id", col("score").alias("bar")
        )
        common_profiles = profiles.withColumn(
            "traits",
            F.filter("traits", lambda feature: feature["weight"] < rare_weight),
        )
        common_profiles = materialize(
            common_profiles.join(score_thresholds, "id", "left").fillna(1, ["bar"]),
            "common-traits",
        )
        top_matches = _select_top_k(
            find_matches(common_profiles, metrics["lightest"] or 0).union(
                _carried(top_matches, n_tasks)
            ),
            n_tasks,
            k,
        )
        score = (col("score") / _WEIGHT_SCALE).alias("score")
        return keep_result(
            top_matches.select(
                "id", "place", "related_id", score, col("n_shared_traits").cast("long")
            )
        )


def _build_inverted_index(films: DataFrame, features: DataFrame) -> DataFrame:
    """Return the id (`trait`), `n_films` and film `ids` of each shared feature. Hot features span several rows."""
    keys = ["kind", "value"]
    block = shiftright("id", 6)
    bit_mask = expr("shiftleft(1L, int(id & 63))")
    features = drop_nulls(features.select(col("id").cast("long"), *keys), ["id", *keys])
    # A bitmap lets far more film ids be broadcast before the join needs a shuffle.
    film_bitmap = MaterializedLookup(
        films.groupBy(block.alias("block")).agg(bit_or(bit_mask).alias("bits"))
    )
    postings = film_bitmap.attach_to(
        features.withColumn("block", block), ["block"]
    ).filter(col("bits").bitwiseAND(bit_mask) != 0)

    # Salts start at 1; 0 marks an unsalted feature.
    salt = pmod(xxhash64("id"), "_n_tasks") + (col("_n_tasks") > 1).cast("int")
    postings = with_task_count(postings, find_hot_keys(features, keys), keys).select(
        "id", salt.alias("part"), *keys
    )
    grouped = postings.repartition(
        get_sort_partition_count(features), *keys, "part"
    ).groupBy(*keys, "part")
    is_salted = col("part") > 0
    posting_lists = grouped.agg(sort_array(collect_set("id")).alias("ids")).filter(
        is_salted | (size("ids") > 1)
    )
    feature_id = monotonically_increasing_id().alias("trait")
    hot_key = when(is_salted, struct(*keys)).alias("part_of")
    posting_lists = posting_lists.select(
        feature_id, hot_key, "ids", size("ids").alias("n_films")
    )
    posting_lists = materialize_with_dense_ids(posting_lists, "trait", "holders")

    merge_agg = struct(
        F.min("trait").alias("trait"), F.sum("n_films").alias("n_films")
    ).alias("whole")
    merged_stats = MaterializedLookup(
        drop_nulls(posting_lists, ["part_of"]).groupBy("part_of").agg(merge_agg)
    )
    columns = [
        coalesce(col("whole")[name], name).alias(name) for name in ("trait", "n_films")
    ]
    return (
        posting_lists.join(merged_stats.rows, "part_of", "left")
        .select(*columns, "ids")
        .filter(col("n_films") > 1)
    )


def _build_film_profiles(
    films: DataFrame, inverted_index: DataFrame, n_films: int
) -> DataFrame:
    """Return each film's `rating` and shared features (`traits`) as (weight, feature id), most frequent first."""
    weight = (
        floor(log1p(n_films / col("n_films")) * _WEIGHT_SCALE)
        .cast("int")
        .alias("weight")
    )
    postings = inverted_index.select(
        explode("ids").alias("id"), weight, "trait"
    ).repartition(get_sort_partition_count(inverted_index), "id")
    sorted_features = sort_array(collect_list(struct("weight", "trait"))).alias(
        "traits"
    )
    return (
        postings.groupBy("id")
        .agg(sorted_features)
        .join(films.groupBy("id").agg(F.max("rating").alias("rating")), "id")
    )


def _plan_tile_grids(
    profiles: DataFrame, min_weight: int, max_weight: int, tile_size: int, k: int
) -> dict[int, tuple[int, int]]:
    """Collect each hot feature's tile grid shape (queries by candidates). There are fewer such features than tiles."""
    task_rows = rows_per_task(profiles.sparkSession)

    def count_partition_sides(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            count_sides(batch, min_weight, max_weight, k)
            for batch in iter_film_batches(batches, task_rows)
        )

    height, width = (
        greatest(ceil(F.sum(side) / tile_size), lit(1))
        for side in ("n_seeking", "n_offered")
    )
    grids = (
        profiles.mapInArrow(count_partition_sides, SIDE_COUNTS_SCHEMA)
        .groupBy("trait")
        .agg(height.alias("height"), width.alias("width"))
    )
    return {
        grid.trait: (grid.height, grid.width)
        for grid in grids.filter("height * width > 1").collect()
    }


def _find_candidate_matches(
    profiles: DataFrame,
    min_weight: int,
    grids: dict[int, tuple[int, int]],
    n_tasks: int,
    k: int,
) -> DataFrame:
    """Return potential top-k matches for features weighing at least `min_weight`, as packets bucketed by film."""
    task_rows = rows_per_task(profiles.sparkSession)
    n_buckets = n_tasks * _BUNDLES_PER_TASK
    n_search_tasks = (
        n_tasks
        + sum(height * width for height, width in grids.values()) // _BUNDLES_PER_TASK
    )

    def bucket_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_film_batches(batches, task_rows):
            yield from serialize_packets(
                assign_tiles_to_buckets(
                    batch, min_weight, k, grids, n_search_tasks * _BUNDLES_PER_TASK
                )
            ).to_batches()

    def search_bucket(films: pa.Table) -> pa.Table:
        return serialize_packets(
            bucket_matches_by_film(top_k_in_tiles(films, k), n_buckets)
        )

    return apply_to_bundles(
        profiles.mapInArrow(bucket_profiles, PACKET_SCHEMA),
        search_bucket,
        PACKET_SCHEMA,
        n_search_tasks,
    )


def _carried(top_matches: DataFrame, n_tasks: int) -> DataFrame:
    """Serialize the top matches so far into packets bucketed by film."""

    def serialize_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from serialize_packets(
                bucket_matches_by_film(pa.table(batch), n_tasks * _BUNDLES_PER_TASK)
            ).to_batches()

    return top_matches.mapInArrow(serialize_matches, PACKET_SCHEMA)


def _select_top_k(matches: DataFrame, n_tasks: int, k: int) -> DataFrame:
    """Return each film's top `k` matches. Duplicate pairs keep the highest score, from their rarest shared feature."""
    return apply_to_bundles(
        matches,
        lambda bucket_matches: top_k_matches(bucket_matches, k),
        TOP_MATCHES_SCHEMA,
        n_tasks,
    )
