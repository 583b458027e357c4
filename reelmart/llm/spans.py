"""Column expressions that find, summarize and replace text spans.

A span is a struct with zero-based `start` and `end` code point offsets (end exclusive) and a `kind`. Its `rank`, the
index of its kind in the rule list, breaks ties between spans with the same start.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reelmart.llm.expressions import let, prefix_scan

_BYTE_ORDER_MARK = bytes.fromhex("0000FEFF")


@dataclass(frozen=True)
class SpanRule:
    """A rule for one kind of span: the leftmost non-overlapping matches of a Java `pattern`, filtered by `accept`.

    If `landmarks` are given, every match must contain one of these substrings, so texts without any are skipped.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] = isnotnull
    landmarks: tuple[str, ...] = ()


def span(
    start: Column, end: Column, rank: int, kind: str, replacement: Column | None = None
) -> Column:
    """Build a span that sorts by start, then rank. `replacement` defaults to a placeholder such as `<EMAIL>`."""
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        end.alias("end"),
        lit(kind).alias("kind"),
        (lit(f"<{kind.upper()}>") if replacement is None else replacement).alias(
            "replacement"
        ),
    )


def find_rule_matches(text: Column, rule: SpanRule) -> Column:
    """Return the `start`, `end` and `value` of each match. Offsets are the cumulative lengths of gaps and matches."""

    def build_match(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate_and_filter(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, rule.pattern), 1, size(values))
        ).otherwise(values)
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        return F.filter(
            zip_with(values, ends, build_match),
            lambda match: rule.accept(match["value"]),
        )

    may_match = reduce(
        operator.or_, [text.contains(substring) for substring in rule.landmarks or [""]]
    )
    return let(
        regexp_extract_all(when(may_match, text).otherwise(""), lit(rule.pattern), 0),
        locate_and_filter,
    )


def matches_to_spans(
    matches: Column, rank: int, kind: str, replacement: Column | None = None
) -> Column:
    """Convert structs with `start` and `end` fields to spans of the given kind."""
    return transform(
        matches,
        lambda match: span(match["start"], match["end"], rank, kind, replacement),
    )


def add_uncovered(spans: Column, candidates: Column) -> Column:
    """Return all `spans`, plus the `candidates` that extend past every preceding span, in sorted order."""

    def add_keep_flag(items: Column, always_keep: bool) -> Column:
        return transform(
            items,
            lambda item: struct(item.alias("span"), lit(always_keep).alias("stays")),
        )

    def drop_covered(combined: Column) -> Column:
        return let(
            _reached(combined["span"]["end"]),
            lambda max_ends: F.filter(
                combined,
                lambda item, i: item["stays"] | (item["span"]["end"] > max_ends[i]),
            ),
        )

    return let(
        sort_array(
            concat(add_keep_flag(spans, True), add_keep_flag(candidates, False))
        ),
        drop_covered,
    )["span"]


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted `spans` in `text`. Overlapping spans are merged and use the first span's replacement."""

    def rebuild_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substring(inputs["points"], start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(_BYTE_ORDER_MARK), encoded), "UTF-32")

        def replace_span(item: Column, i: Column) -> Column:
            prev_end = inputs["reached"][i]
            return when(
                item["start"] >= prev_end,
                concat(slice_text(prev_end, item["start"]), item["replacement"]),
            )

        return concat_ws(
            "",
            transform(spans, replace_span),
            slice_text(element_at(inputs["reached"], -1), length(text)),
        )

    # UTF-32 allows constant-time indexing, whereas `substring` on a string scans from the beginning.
    inputs = struct(
        encode(text, "UTF-32").alias("points"), _reached(spans["end"]).alias("reached")
    )
    return when(size(spans) > 0, let(inputs, rebuild_text)).otherwise(text)


def span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build report columns: `n_<kind>` per base kind, the `base_sha256` of those spans, and all `spans` serialized."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda item: item["kind"].isin(*kinds))

    def serialize(items: Column) -> Column:
        return concat_ws(
            ",",
            transform(items, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    return [
        *counts,
        sha2(serialize(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]


def _reached(ends: Column) -> Column:
    """Return the running maximum of `ends` before each span, followed by the overall maximum."""
    return array_prepend(prefix_scan(ends, greatest), 0)
