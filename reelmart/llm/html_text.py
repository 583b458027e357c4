"""Extract the main text of web pages with two-pass, rule-based boilerplate removal (based on Pomikalek, 2011).

The first pass classifies each block independently by its length, stop-word density and link density. The second
reclassifies ambiguous blocks using their nearest good or bad neighbours. Python is only used to split a page into
blocks; both passes are column expressions and require no shuffle.
"""

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    exists,
    get,
    length,
    lit,
    reverse,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelmart.llm.expressions import let, prefix_scan, extract_terms
from reelmart.llm.html_blocks import (
    ARTICLE,
    BLOCKS_SCHEMA,
    MAIN,
    PAGE,
    TITLED,
    parse_blocks,
)
from reelmart.llm.stop_words import STOP_WORDS

_GOOD, _BAD = "good", "bad"
_LIKELY = "likely"
_SHORT = "short"
_UNLIKELY = "unlikely"


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds. A block is short below `short_chars` and needs `long_chars` to be good on its own."""

    short_chars: int = 70
    long_chars: int = 200
    min_stop_word_density: float = 0.08
    max_link_density: float = 0.5
    stop_words: Collection[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a `text` column with the main content of `html`: its good blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed; one `<br>` becomes a space and two end
    a block. If the markup identifies an article, text is extracted from it and its boundaries count as good neighbours,
    which preserves articles with short lines or in an unsupported language. Otherwise the page boundaries count as bad.

    Null pages, empty pages and pages without main text yield ''. Rows are processed independently, so ids may be null
    or duplicated, and empty input returns no rows. Other columns pass through; an existing `text` is overwritten.
    """
    block_type = DataType.fromDDL(BLOCKS_SCHEMA)
    arrow_type = to_arrow_type(block_type)

    @arrow_udf(block_type)
    def split_into_blocks(html: pa.Array) -> pa.Array:
        return pa.array(
            (parse_blocks(page.as_py() or "") for page in html),
            arrow_type,
            size=len(html),
        )

    def build_main_text(blocks: Column) -> Column:
        return let(
            _select_content_region(blocks),
            lambda region: _concat_good_blocks(blocks, region, rules),
        )

    return pages.withColumn(
        "text", let(split_into_blocks(col("html").cast("string")), build_main_text)
    )


def _select_content_region(blocks: Column) -> Column:
    """Select the narrowest marked-up region that contains the title or over a third of the non-link text.

    Markup alone is not enough, because teasers are also tagged as articles.
    """

    def count_non_link_chars(region: int) -> Column:
        region_blocks = F.filter(blocks, lambda block: block["focus"] >= region)
        return aggregate(
            region_blocks,
            lit(0),
            lambda acc, block: acc + length(block["text"]) - block["link_chars"],
        )

    def has_main_content(region: int) -> Column:
        has_title = exists(
            blocks, lambda block: (block["focus"] >= region) & (block["heading"] == 1)
        )
        return (has_title & (region != TITLED)) | (
            count_non_link_chars(region) > count_non_link_chars(PAGE) / 3
        )

    def is_present(region: int) -> Column:
        return array_contains(blocks["focus"], region)

    candidates = [
        when(is_present(region) & has_main_content(region), region)
        for region in (ARTICLE, TITLED, MAIN)
    ]
    return coalesce(*candidates, lit(PAGE))


def _concat_good_blocks(blocks: Column, region: Column, rules: BlockRules) -> Column:
    in_article = region.isin(MAIN, ARTICLE)
    region_blocks = F.filter(blocks, lambda block: block["focus"] >= region)
    classified = transform(
        region_blocks,
        lambda block: block.withField(
            "label", _classify_block(block, in_article, rules)
        ),
    )
    return concat_ws(
        "\n",
        let(
            let(classified, _ensure_good_block),
            lambda labelled: _reclassify_by_neighbors(labelled, in_article),
        )["text"],
    )


def _classify_block(block: Column, in_article: Column, rules: BlockRules) -> Column:
    """Label a block independently of its neighbours (first pass).

    Outside an article, a short line with a link is treated as navigation, and text with too few stop words as unlikely
    to be content.
    """

    def has_enough_stop_words(terms: Column) -> Column:
        n_stop_words = size(
            F.filter(terms, lambda term: term.isin(sorted(rules.stop_words)))
        )
        return (n_stop_words > 0) & (
            n_stop_words >= rules.min_stop_word_density * size(terms)
        )

    text = block["text"]
    n_chars = length(block["text"])
    return (
        when(block["link_chars"] > rules.max_link_density * n_chars, _BAD)
        .when(~in_article & (n_chars < rules.long_chars) & text.contains("©"), _BAD)
        .when(
            n_chars < rules.short_chars,
            when(~in_article & (block["link_chars"] > 0), _BAD).otherwise(_SHORT),
        )
        .when(
            let(extract_terms(text), has_enough_stop_words),
            when(n_chars >= rules.long_chars, _GOOD).otherwise(_LIKELY),
        )
        .otherwise(when(in_article, _LIKELY).otherwise(_UNLIKELY))
    )


def _ensure_good_block(blocks: Column) -> Column:
    """Promote the longest likely block if no block is good, so that short texts survive the second pass."""

    def length_if_likely(block: Column) -> Column:
        return when(block["label"] == _LIKELY, length(block["text"]))

    def promote_longest(max_length: Column) -> Column:
        return transform(
            blocks,
            lambda b: when(
                length_if_likely(b) == max_length, b.withField("label", lit(_GOOD))
            ).otherwise(b),
        )

    has_good = array_contains(blocks["label"], _GOOD)
    return when(has_good, blocks).otherwise(
        let(array_max(transform(blocks, length_if_likely)), promote_longest)
    )


def _reclassify_by_neighbors(blocks: Column, boundaries_are_good: Column) -> Column:
    """Resolve ambiguous blocks from their neighbours and return the blocks to keep (second pass).

    Any ambiguous block is kept if it has a good neighbour in the same container. Across containers, a likely block
    needs one good neighbour and a short block needs two. A heading is kept or dropped with the block it introduces.
    """

    def should_keep(
        block: Column, next_block: Column, before: Column, after: Column
    ) -> Column:
        is_good = [
            coalesce(neighbor["label"] == _GOOD, boundaries_are_good)
            for neighbor in (before, after)
        ]
        same_container = [
            coalesce(neighbor["container"] == block["container"], lit(True))
            for neighbor in (before, after)
        ]
        return (
            when(block["label"].isin(_GOOD, _BAD), block["label"] == _GOOD)
            .when((block["heading"] > 1) & (next_block["label"] == _BAD), False)
            .when((block["heading"] > 1) & is_good[1], True)
            .when(
                (block["label"] == _LIKELY) | (block["heading"] == 1),
                is_good[0] | is_good[1],
            )
            .when((block["label"] == _SHORT) & is_good[0] & is_good[1], True)
            .otherwise(
                (is_good[0] & same_container[0]) | (is_good[1] & same_container[1])
            )
        )

    def forward_fill(values: Column) -> Column:
        return prefix_scan(
            values, lambda previous, current: coalesce(current, previous)
        )

    unambiguous = transform(
        blocks, lambda block: when(block["label"].isin(_GOOD, _BAD), block)
    )
    nearest_neighbors = array(
        forward_fill(unambiguous), reverse(forward_fill(reverse(unambiguous)))
    )
    return let(
        nearest_neighbors,
        lambda neighbors: F.filter(
            blocks,
            lambda block, i: should_keep(
                block, get(blocks, i + 1), neighbors[0][i], neighbors[1][i]
            ),
        ),
    )
