"""Exact co-occurrence and set similarity joins that avoid enumerating every overlapping pair.

Both use prefix filtering (Chaudhuri et al., ICDE 2006; Xiao et al., WWW 2008): two sets that share `k` elements still
share `j` after each drops its `k - j` most frequent. A hot key, such as a very large cast or a prolific actor, thus
never generates candidate pairs on its own. It is only looked up to verify candidates generated by other keys.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from reelmart.operators.joins import (
    MaterializedLookup,
    get_pair_skew_threshold,
    expanding_join,
    find_hot_keys,
    join_in_tiles,
    lookup_join,
)
from reelmart.operators.keys import count_by_key
from reelmart.operators.rows import union_all
from reelmart.operators.windows import top_k_per_key
from reelmart.runtime.scratch import materialize, materialize_if_large
from reelmart.runtime.sizing import has_small_input

_PAIR = ("member_a", "member_b")


def find_cooccurring_pairs(
    left: DataFrame,
    right: DataFrame | None,
    group: str,
    member: str,
    min_shared: int,
    *aggs: Column,
    n_groups: str | None = None,
) -> DataFrame:
    """Find the pairs of members that share at least `min_shared` groups.

    Returns `member_a`, `member_b`, `n_shared` and `aggs`, which aggregate additional columns of `left` over the shared
    groups. See `find_cooccurrences` for the other parameters.
    """
    matches = find_cooccurrences(left, right, group, member, min_shared, n_groups)
    return (
        matches.groupBy(*_PAIR)
        .agg(F.count("*").alias("n_shared"), *aggs)
        .filter(col("n_shared") >= min_shared)
    )


def find_cooccurrences(
    left: DataFrame,
    right: DataFrame | None,
    group: str,
    member: str,
    min_shared: int,
    n_groups: str | None = None,
) -> DataFrame:
    """Return one row per member pair and shared group.

    The result is complete for pairs that share at least `min_shared` groups and may include rows for other pairs.

    Both inputs must have distinct, non-null (group, member) rows and are read more than once. With `right=None`, `left`
    is self-joined with `member_a < member_b`. Self-pairs are always excluded. Additional columns of `left` are kept.
    If one of them holds each member's group count, pass its name as `n_groups` to skip an aggregation.

    Members with too few groups are filtered out first. Only groups within `get_pair_skew_threshold` are then fully
    expanded into pairs. A qualifying pair that shares none of those must share two hot groups, so it is matched on
    pairs of hot groups. With `min_shared=1` every pair qualifies, and a tiled join spreads hot groups across tasks.

    Filtering members shuffles the whole input, so `right` is not filtered if there are no hot groups and the join
    produces no more pairs than `right` has rows.
    """
    side_a = _filter_by_min_groups(left, member, min_shared, n_groups)
    if right is None:
        side_b = side_a
        hot_groups = find_hot_keys(side_a, [group], get_pair_skew_threshold(left))
    else:
        side_b = right.select(group, member)
        hot_groups, has_fanout = _profile_group_skew(side_a, side_b, group)
        if hot_groups is not None or has_fanout:
            side_b = _filter_by_min_groups(side_b, member, min_shared)
    pair_filter = (
        col("member_a") < col("member_b")
        if right is None
        else col("member_a") != col("member_b")
    )

    side_a = side_a.withColumnRenamed(member, "member_a")
    side_b = side_b.select(group, col(member).alias("member_b"))
    if hot_groups is not None:
        return _find_skewed_cooccurrences(
            side_a, side_b, group, pair_filter, hot_groups, min_shared
        )
    # The skew threshold bounds the fan-out in each group, so the join output grows linearly.
    return expanding_join(side_a, side_b, [group]).filter(pair_filter)


def find_similar_sets(
    df: DataFrame, key: str, element: str, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least `threshold`.

    Returns `key_a`, `key_b`, `n_shared` and `similarity`, with `key_a < key_b`. `df` must have distinct, non-null
    (key, element) rows and is read more than once. Sets with fewer than `min_size` elements are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_sim = Fraction(str(threshold))
    set_sizes = count_by_key(df, [key], "size").filter(col("size") >= min_size)
    with_sizes = materialize_if_large(lookup_join(df, set_sizes, [key]), "sets")
    with_frequencies = lookup_join(
        with_sizes, count_by_key(with_sizes, [element], "frequency"), [element]
    )
    elements = materialize(
        with_frequencies.select(col(key).alias("key"), element, "size", "frequency"),
        "elements",
    )
    shared_elements = elements.filter(col("frequency") > 1)

    # Minimum overlap for the small set of a pair, and for the large set when paired with the smallest possible set.
    size = col("size")
    small_overlap = _ceil_product(2 * size, min_sim / (1 + min_sim))
    large_overlap = greatest(
        _ceil_product(size, min_sim),
        _ceil_product(size + min_size, min_sim / (1 + min_sim)),
    )
    with_bounds = materialize(
        lookup_join(
            shared_elements,
            _compute_prefix_bounds(elements, small=small_overlap, large=large_overlap),
            ["key"],
        )
    )

    def select_prefix(side: str) -> DataFrame:
        prefix = with_bounds.filter(col("frequency") <= col(f"{side}.ends"))
        return prefix.select(element, "key", "size", f"{side}.hold").toDF(
            element, side, f"{side}_size", f"{side}_hold"
        )

    pair_cols = ["small", "small_size", "large", "large_size"]
    total_size = col("small_size") + col("large_size")
    min_overlap = _ceil_product(total_size, min_sim / (1 + min_sim))
    prefix_matches = (
        join_in_tiles(select_prefix("small"), select_prefix("large"), element)
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(col("small_size") >= min_overlap)
        .withColumn("_enough", least(min_overlap, "small_hold", "large_hold"))
    )
    candidates = (
        count_by_key(prefix_matches, [*pair_cols, "_enough"], "_n")
        .filter(col("_n") >= col("_enough"))
        .select(*pair_cols)
    )

    probes = join_in_tiles(
        shared_elements.select(col("key").alias("small"), element),
        materialize(candidates),
        "small",
    )
    large_set_elements = shared_elements.select(col("key").alias("large"), element)
    intersections = lookup_join(
        materialize_if_large(probes),
        large_set_elements,
        ["large", element],
        "left_semi",
    )
    return (
        count_by_key(intersections, pair_cols, "n_shared")
        .filter(col("n_shared") >= min_overlap)
        .select(
            least("small", "large").alias("key_a"),
            greatest("small", "large").alias("key_b"),
            "n_shared",
            (col("n_shared") / (total_size - col("n_shared"))).alias("similarity"),
        )
    )


def _filter_by_min_groups(
    df: DataFrame, member: str, min_shared: int, n_groups: str | None = None
) -> DataFrame:
    if min_shared <= 1:
        return df
    if n_groups:
        return df.filter(col(n_groups) >= min_shared)
    eligible = materialize_if_large(
        count_by_key(df, [member], "_n").filter(col("_n") >= min_shared), "members"
    )
    hot_keys = (
        None if has_small_input(df) else find_hot_keys(eligible, [member], size="_n")
    )
    return materialize(
        lookup_join(df, eligible, [member], "left_semi", hot=hot_keys), "regulars"
    )


def _profile_group_skew(
    left: DataFrame, right: DataFrame, group: str
) -> tuple[DataFrame | None, bool]:
    """Return the groups with too many pairs for one task, and whether total pairs exceed the row count of `right`."""
    n_left = col("_n_left")
    n_right = col("_n_right")
    observation = Observation()
    sizes = (
        union_all(
            [
                left.select(group, lit(1).alias("_left")),
                right.select(group, lit(1).alias("_right")),
            ]
        )
        .groupBy(group)
        .agg(F.count("_left").alias("_n_left"), F.count("_right").alias("_n_right"))
        .observe(
            observation, (F.sum(n_left * n_right) > F.sum(n_right)).alias("expands")
        )
    )
    # A group present on only one side produces no pairs, but its rows are still shuffled to a single task.
    size = sqrt(greatest(n_left * n_right, n_left, n_right))
    hot_groups = find_hot_keys(
        sizes.withColumn("_size", size),
        [group],
        get_pair_skew_threshold(left),
        size="_size",
    )
    return hot_groups, bool(observation.get["expands"])


def _find_skewed_cooccurrences(
    left: DataFrame,
    right: DataFrame,
    group: str,
    pair_filter: Column,
    hot_groups: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Pair members in non-hot groups, then look up hot groups only for candidates that could reach `min_shared`."""
    if min_shared <= 1:
        return join_in_tiles(left, right, group).filter(pair_filter)
    cold_matches = expanding_join(
        *[side.join(hot_groups, group, "left_anti") for side in (left, right)], [group]
    ).filter(pair_filter)
    hot_rows = [
        materialize(side.join(hot_groups.toDF(group, "_size"), group), "crowds")
        for side in (left, right)
    ]
    signatures = [
        _generate_hot_group_pairs(side, group, member, min_shared - 2)
        for side, member in zip(hot_rows, _PAIR)
    ]
    signature_matches = (
        join_in_tiles(*signatures, "_one", "_other").filter(pair_filter).select(*_PAIR)
    )

    candidates = union_all(
        [cold_matches.select(*_PAIR, lit(1).alias("_met")), signature_matches]
    )
    for side, member in zip(hot_rows, _PAIR):
        candidates = candidates.join(
            MaterializedLookup(count_by_key(side, [member], f"_n_{member}")).rows,
            member,
        )
    hot_count_cols = [f"_n_{member}" for member in _PAIR]
    candidates = candidates.groupBy(*_PAIR, *hot_count_cols).agg(
        F.count("_met").alias("_n_met")
    )
    candidates = materialize(
        candidates.filter(col("_n_met") + least(*hot_count_cols) >= min_shared),
        "candidates",
    )

    # Expand each pair by the member with fewer hot groups, then look those groups up for the other member.
    hot_matches = []
    left_has_fewer = col(hot_count_cols[0]) <= col(hot_count_cols[1])
    for probe_idx, lookup_idx, condition in [
        (0, 1, left_has_fewer),
        (1, 0, ~left_has_fewer),
    ]:
        probes = materialize(
            join_in_tiles(
                candidates.filter(condition).select(*_PAIR),
                hot_rows[probe_idx],
                _PAIR[probe_idx],
            ),
            "probes",
        )
        hot_matches.append(
            lookup_join(
                probes, hot_rows[lookup_idx].drop("_size"), [group, _PAIR[lookup_idx]]
            ).select(*cold_matches.columns)
        )
    return union_all([cold_matches, *hot_matches])


def _generate_hot_group_pairs(
    hot_rows: DataFrame, group: str, member: str, n_excluded: int
) -> DataFrame:
    """Generate each member's pairs of hot groups as `_one` and `_other`, skipping its `n_excluded` largest groups."""
    if n_excluded:
        largest_groups = top_k_per_key(
            hot_rows, [member], [desc("_size"), group], n_excluded, "_place"
        )
        hot_rows = materialize(
            hot_rows.join(largest_groups, [member, group], "left_anti"), "prefixes"
        )
    left, right = (
        hot_rows.select(member, col(group).alias(name)) for name in ("_one", "_other")
    )
    return materialize(
        join_in_tiles(left, right, member).filter("_one < _other"), "signatures"
    )


def _compute_prefix_bounds(df: DataFrame, **overlaps: Column) -> DataFrame:
    """Compute the prefix's cutoff frequency (`ends`) and required matches (`hold`) for each set and named overlap.

    Extending a prefix by one element requires two matches, which prunes most false positives. A prefix is extended
    only if it then contains no hot element. Only a set's distinct frequencies are sorted: at most `sqrt(2n)` for `n`
    rows.
    """
    running_count = F.sum("_n").over(Window.partitionBy("key").orderBy("frequency"))
    histogram = count_by_key(df, ["key", "size", "frequency"], "_n").withColumn(
        "_before", running_count - col("_n")
    )

    def build_bound(min_matches: int, overlap: Column) -> Column:
        max_frequency = F.max(
            when(col("_before") < col("size") - overlap + min_matches, col("frequency"))
        )
        return struct(max_frequency.alias("ends"), lit(min_matches).alias("hold"))

    def choose_bound(overlap: Column) -> Column:
        extended = build_bound(2, overlap)
        return when(
            extended["ends"] <= get_pair_skew_threshold(df), extended
        ).otherwise(build_bound(1, overlap))

    return histogram.groupBy("key").agg(
        *[choose_bound(overlap).alias(name) for name, overlap in overlaps.items()]
    )


def _ceil_product(count: Column, factor: Fraction) -> Column:
    """Compute `ceil(count * factor)` in integers, so floating-point error cannot drop a pair on the threshold."""
    return call_function(
        "div",
        count * factor.numerator + factor.denominator - 1,
        lit(factor.denominator),
    )
