"""Document quality filters: two fixed rules, then robust multivariate outlier detection per language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    exclude_documents,
    working_space,
)
from reelmart.llm.expressions import let, ngrams, index_range, extract_words
from reelmart.llm.robust import fit_mcd, squared_distance
from reelmart.operators.joins import equi_join
from reelmart.operators.keys import count_by_key
from reelmart.runtime.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL = "[#*$%&|<>]"
_PLAIN_TEXT = r"[\p{Ll}\s\p{Lo}\p{Lm}\p{M}]+"

# Maps each feature, transformed to be roughly normal for ordinary text, to its scale: the smallest meaningful spread.
_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "ln(n_words / n_lines)": 0.8,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_non_letters / word_chars)": 0.05,
    "n_dup_lines / n_lines": 0.15,
    "n_repeat_words / n_words": 0.08,
}
# At this word count, sampling noise alone doubles the variance relative to a long text.
_NOISY_WORDS = 20


def evaluate_quality(
    docs: DataFrame,
    max_distance: float = 7.0,
    support: float = 0.6,
    min_group_size: int = 100,
) -> DataFrame:
    """Return one row per document with its `text_statistics`, `base_failed`, Mahalanobis `distance` and `kept` flag.

    A text fails the fixed rules if it has fewer than `MIN_WORDS` words, or more than `MAX_REPEATED_PERCENT` of them are
    in repeated windows. Other texts are kept if they are within `max_distance` of the minimum covariance determinant
    estimate for their language and source, fitted on the most homogeneous `support` fraction of that group. Duplicates
    count once in the fit. A group with fewer than `min_group_size` distinct documents falls back to the estimate for
    its language, and a small language to the estimate for the whole corpus.

    A null or empty text has no words and fails with a null distance. A null language or source forms its own group, and
    ids do not affect the result. Duplicate input rows each produce an output row, empty input produces empty output,
    and no other columns are read.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("the support is a share from 0.5 to 1")
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    features = array(
        *[expr(f"({feature}) / {scale}d") for feature, scale in _FEATURES.items()]
    )
    with working_space(docs) as persist_result:
        texts = select_keyed_texts(docs, "lang", "source")
        stats = texts.select(
            *DOC_KEY_COLUMNS,
            "lang",
            "source",
            inline(array(text_statistics(col("text")))),
        )
        with_features = materialize(
            stats.withColumn("base_failed", base_failed), "statistics"
        ).withColumn("x", when(~base_failed, features))
        points = materialize(
            with_features.filter(~base_failed)
            .select("lang", "source", "variant", "x")
            .distinct(),
            "points",
        )
        estimates = _fit_group_estimates(points, support, min_group_size)
        distance = sqrt(
            squared_distance(len(_FEATURES)) * n_words / (n_words + _NOISY_WORDS)
        )
        return persist_result(
            equi_join(
                with_features, estimates, ["lang", "source"], "left", nulls_match=True
            )
            .withColumn("distance", F.round(distance, 4))
            .withColumn("kept", ~base_failed & (col("distance") <= max_distance))
            .drop("x", "centre", "precision")
        )


def drop_low_quality(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the documents kept by `evaluate_quality`, with columns unchanged."""
    rejected = evaluate_quality(docs, **settings).filter(~col("kept"))
    return exclude_documents(docs, rejected, "lang", "source")


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Characters are code points, and blank lines are ignored.

    `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts the words in windows of
    `REPEAT_WINDOW` words that occur more than once, including the first occurrence.
    """

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        special_chars = parts["marks"]
        n_non_letters = length(regexp_replace(special_chars, r"\p{L}+", ""))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(special_chars)
            - length(regexp_replace(special_chars, f"{_SYMBOL}+", "")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(
                let(words, lambda tokens: ngrams(tokens, REPEAT_WINDOW, xxhash64)),
                _count_repeated_words,
            ),
            "n_lines": size(lines),
            "n_capitals": length(special_chars) - n_non_letters,
            "n_non_letters": n_non_letters,
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    parts = struct(
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        regexp_replace(text, _PLAIN_TEXT, "").alias("marks"),
    )
    return let(parts, compute_counts)


def _fit_group_estimates(
    points: DataFrame, support: float, min_group_size: int
) -> DataFrame:
    """Fit and materialize the `centre` and `precision` used to score each `lang` and `source`."""
    source_key, language_key, corpus_key = (
        to_json(array(*keys)) for keys in (["lang", "source"], ["lang"], [lit(0)])
    )
    language_counts = count_by_key(points, ["lang"], "n_in_language")
    group_sizes = equi_join(
        count_by_key(points, ["lang", "source"], "n"),
        language_counts,
        ["lang"],
        "inner",
        nulls_match=True,
    )
    group_key = when(col("n") >= min_group_size, source_key).when(
        col("n_in_language") >= min_group_size, language_key
    )
    group_mapping = materialize(
        group_sizes.select(
            "lang", "source", group_key.otherwise(corpus_key).alias("group")
        ),
        "groups",
    )
    members = points.select(
        explode(array(source_key, language_key, corpus_key)).alias("group"), "x"
    )
    fitted = fit_mcd(
        materialize(members.join(group_mapping, "group", "left_semi"), "members"),
        len(_FEATURES),
        support,
    )
    return materialize(group_mapping.join(fitted, "group").drop("group"), "estimates")


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes equal window hashes adjacent. Most texts have no repeats and skip the sort.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        pair_indices = F.filter(
            index_range(size(sorted_windows) - 1),
            lambda i: sorted_windows[i]["hash"] == sorted_windows[i + 1]["hash"],
        )
        return sort_array(
            flatten(
                transform(
                    pair_indices,
                    lambda i: array(
                        sorted_windows[i]["at"], sorted_windows[i + 1]["at"]
                    ),
                )
            )
        )

    def count_covered_words(starts: Column) -> Column:
        increments = ngrams(
            starts,
            2,
            lambda previous, current: least(current - previous, lit(REPEAT_WINDOW)),
        )
        return aggregate(
            increments, lit(REPEAT_WINDOW), lambda acc, increment: acc + increment
        )

    sorted_windows = sort_array(
        transform(hashes, lambda value, i: struct(value.alias("hash"), i.alias("at")))
    )
    all_distinct = size(array_distinct(hashes)) == size(hashes)
    return when(all_distinct, 0).otherwise(
        let(let(sorted_windows, find_repeated_starts), count_covered_words)
    )
