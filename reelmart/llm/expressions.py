"""Column expressions over the words of a single text. Each is at most O(n log n) in the number of words."""

import json
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat_ws,
    from_json,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def extract_words(text: Column) -> Column:
    """Split text on ASCII whitespace, leaving the words unchanged. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def extract_terms(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens for comparisons that ignore case and punctuation."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TERM_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Referenced directly in a lambda, it is re-evaluated per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def constant(values: list, data_type: str) -> Column:
    """Embed a large array as a single constant in the query plan. `lit` would create one expression per element."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), data_type)


def index_range(end: Column, start: Column | int = 0) -> Column:
    """Return an array of the integers from `start` (inclusive) to `end` (exclusive)."""
    return when(end > start, sequence(lit(start), end - 1)).otherwise(
        F.array().cast("array<int>")
    )


def ngrams(items: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply `combine` to each sliding window of `width` items. Bind `items` with `let` to avoid re-evaluating it."""
    starts = index_range(size(items) - (width - 1))
    return transform(
        starts,
        lambda i: combine(items[i], *[items[i + offset] for offset in range(1, width)]),
    )


def spaced(*parts: Column) -> Column:
    return concat_ws(" ", *parts)


def prefix_scan(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with an associative `combine(left, right)`, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        items,
        lambda array: aggregate(
            index_range(length(F.bin(size(array)))), array, scan_step
        ),
    )


def meets_min_ratio(
    count: Column, min_ratio: float | Fraction, total: Column
) -> Column:
    """Check `count >= min_ratio * total` in integer arithmetic to avoid rounding errors at the threshold."""
    ratio = Fraction(str(min_ratio)).limit_denominator()
    return (
        count.cast("long") * ratio.denominator >= total.cast("long") * ratio.numerator
    )
