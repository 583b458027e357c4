"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled for every epoch. A document's virtual finish time is its source's
cumulative word count, including that document, divided by the source's target weight. When sorted by finish time, every
prefix of the merged queues has the target proportions, so the mix is the longest prefix that fits the budget.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelmart.functions.randomness import DEFAULT_SEED
from reelmart.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    with_findings,
    working_space,
)
from reelmart.llm.expressions import extract_words
from reelmart.operators.joins import equi_join
from reelmart.operators.rows import create_literal_df
from reelmart.operators.windows import with_row_number, with_running_sum
from reelmart.runtime.scratch import materialize, materialize_measured

# Adds a `weight` column to a DataFrame of all sources with columns `source` and `source_size`.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for `docs`: `sizes` holds each row's word count and `turns` each document's sampling schedule."""

    docs: DataFrame
    sizes: DataFrame
    turns: DataFrame

    def documents(self) -> DataFrame:
        """Return the mixed corpus: one row per sampled occurrence, with its `epoch` and `position` (word offset)."""
        scheduled_df = with_findings(
            self.docs,
            self.turns,
            lambda findings: {"position": findings["turns"]},
            "source",
        )
        occurrence = col("position")
        return scheduled_df.withColumn("position", explode(occurrence)).withColumns(
            {"position": occurrence["position"], "epoch": occurrence["epoch"]}
        )

    def usage(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and `taken` for each input row.

        `taken` is the number of words sampled from the row, including repeats.
        """
        n_occurrences = coalesce(array_size("turns"), lit(0))
        return equi_join(
            self.sizes, self.turns, DOC_KEY_COLUMNS, "left", nulls_match=True
        ).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (n_occurrences * col("size")).alias("taken"),
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = DEFAULT_SEED,
) -> MixPlan:
    """Allocate a word `budget` across sources by weight. The budget defaults to the corpus's word count.

    Each source's target is capped at `max_epochs` times its size, and the excess is redistributed to the other sources.
    Documents are never split and the budget is never exceeded, so a source is within about one document of its target.
    The result is deterministic for the same rows and `seed`; ties in finish time are broken by `doc_id`.

    Null is treated as a regular source. Texts with no words and sources without a positive weight are never sampled.
    Duplicate rows are counted individually and sampled together. Null ids are allowed, empty input gives an empty mix,
    and other columns are handled as described in the package documentation.
    """
    if max_epochs < 1:
        raise ValueError("a mix needs at least one epoch")
    with working_space(docs) as persist_result:
        word_count = size(extract_words(col("text"))).cast("long").alias("size")
        counts_df = select_keyed_texts(docs, "source").select(
            *DOC_KEY_COLUMNS, "source", word_count
        )
        counts_df, metrics = materialize_measured(
            counts_df, "sizes", n_words=coalesce(F.sum("size"), lit(0))
        )
        budget = metrics["n_words"] if budget is None else budget
        sources_df = materialize(
            weight_fn(
                counts_df.groupBy("source").agg(F.sum("size").alias("source_size"))
            ),
            "sources",
        )
        sizes_df = persist_result(
            equi_join(
                counts_df,
                _with_targets(sources_df, budget, max_epochs),
                ["source"],
                "inner",
                nulls_match=True,
            )
        )
        return MixPlan(
            docs,
            sizes_df,
            persist_result(
                _build_sampling_schedule(sizes_df, budget, max_epochs, seed)
            ),
        )


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name, falling back to `default`."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weights_df = create_literal_df(
            sources_df.sparkSession, weights.items(), "source string, weight double"
        )
        return equi_join(
            sources_df, weights_df, ["source"], "left", nulls_match=True
        ).fillna({"weight": float(default)})

    return assign_weights


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = with_row_number(sources_df, [asc_nulls_last("source")], "number")
        weight_idx = ((col("number") - 1) % len(weights)).cast("int")
        return numbered_df.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        ).drop("number")

    return assign_weights


def _with_targets(sources_df: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Compute each source's `target` word count by water-filling.

    Increase the words per unit of weight until the uncapped sources use all of the budget left by the capped ones.
    """
    capacity = col("source_size") * max_epochs
    weight = greatest("weight", lit(0.0))
    level = 0.0
    while True:
        is_capped = weight * level > capacity
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.select(
                "source", "source_size", least(weight * level, capacity).alias("target")
            )
        level = next_level


def _build_sampling_schedule(
    sizes_df: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    """Return the (epoch, position) occurrences of each sampled document in a `turns` column.

    Both running sums use a range-partitioned sort to avoid skew: a source with a third of the rows gets a third of the
    tasks.
    """
    queues_df = (
        sizes_df.filter((col("size") > 0) & (col("target") > 0))
        .groupBy(*DOC_KEY_COLUMNS, "source", "target")
        .agg(F.sum("size").alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", *DOC_KEY_COLUMNS))
    )
    cumulative_df = with_running_sum(
        queues_df, ["source"], ["epoch", "draw", *DOC_KEY_COLUMNS], "size", "sent"
    )
    finish_times_df = cumulative_df.select(
        *DOC_KEY_COLUMNS,
        "epoch",
        "size",
        (col("sent") / (col("target") / budget)).alias("finish_time")
    )
    sampled_df = with_running_sum(
        finish_times_df, [], ["finish_time", *DOC_KEY_COLUMNS], "size", "served"
    ).filter(col("served") <= budget)
    occurrence = struct("epoch", (col("served") - col("size")).alias("position"))
    return sampled_df.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(occurrence)).alias("turns")
    )
