"""Detect short benchmark items inside long documents with a size-partitioned MinHash containment search.

An item copied verbatim into a long document has near-zero Jaccard similarity to it, so the search is asymmetric.
As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and each partition is tuned to its upper bound:
an item's sketch keeps more of its smallest hashes than a matching document is allowed to miss. A document's sketch
holds all its hashes up to the maximum hash of the partitions it is long enough to match. There are no false negatives,
and candidates are verified against the actual shingles.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from reelmart.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    exclude_documents,
    working_space,
)
from reelmart.llm.expressions import meets_min_ratio, let, ngrams, spaced, extract_terms
from reelmart.operators.joins import MaterializedLookup, equi_join
from reelmart.operators.keys import count_by_key
from reelmart.runtime.scratch import materialize

# Hashes kept in a sketch beyond the allowed misses, so that one coincidentally shared phrase does not produce a candidate.
_EXTRA_SKETCH_HASHES = 2


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    min_item_words: int = 3,
) -> DataFrame:
    """Return one row per document and benchmark `item_id` whose `containment` is at least `threshold`.

    Containment is the fraction of the item's distinct shingles found in the document, ignoring case and punctuation.
    Items shorter than a shingle must match in full. Items with fewer than `min_item_words` words, such as "yes", are too
    short to indicate contamination and are ignored. Null and empty texts never match, null ids are preserved, and
    duplicate rows in either table are reported once. Either table may be empty, and only the ids and `text` are read.
    """
    if not 0 < threshold <= 1 or min(shingle_words, min_item_words) < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and word counts at least 1"
        )
    with working_space(docs) as persist_result:
        texts = select_keyed_texts(docs)
        shingles = materialize(
            _item_shingles(benchmark, shingle_words, min_item_words), "items"
        )
        index = MaterializedLookup(_item_sketches(shingles, threshold)).rows
        # Small enough to collect: one row per power-of-two size partition and shingle width.
        partitions = (
            index.groupBy("width", "partition")
            .agg(F.min("size"), F.max("hash"))
            .collect()
        )

        hits = texts.select(
            *DOC_KEY_COLUMNS,
            explode(_document_sketch(partitions, threshold)).alias("hash")
        ).join(index, "hash")
        candidates = (
            count_by_key(hits, [*DOC_KEY_COLUMNS, "item", "needed"])
            .filter("n_rows >= needed")
            .select(*DOC_KEY_COLUMNS, "item")
        )
        widths = sorted({partition.width for partition in partitions}) or [
            shingle_words
        ]
        return persist_result(
            _verify_candidates(
                materialize(candidates, "candidates"),
                texts,
                shingles,
                widths,
                threshold,
            )
        )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the maximum `containment` (0 if no match) for each input row."""
    matches = find_benchmark_items(docs, benchmark, **options)
    summary = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    joined = equi_join(
        select_keyed_texts(docs).select(*DOC_KEY_COLUMNS),
        materialize(summary),
        DOC_KEY_COLUMNS,
        "left",
        nulls_match=True,
    )
    return joined.select(
        "doc_id", isnotnull("n_items").alias("contaminated"), "n_items", "containment"
    ).fillna(0, ["n_items", "containment"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents matched by `find_benchmark_items`, leaving all columns unchanged."""
    return exclude_documents(docs, find_benchmark_items(docs, benchmark, **options))


def _item_shingles(
    benchmark: DataFrame, shingle_words: int, min_item_words: int
) -> DataFrame:
    """Return one row per `item` and distinct `shingle`, with its `hash`, its `width` in words and the item's `size`."""

    def build_shingle(*words: Column) -> Column:
        return struct(spaced(*words).alias("shingle"), xxhash64(*words).alias("hash"))

    terms, width = col("terms"), col("width")
    widths = range(min(min_item_words, shingle_words), shingle_words + 1)
    shingles = coalesce(
        *[when(width == n, ngrams(terms, n, build_shingle)) for n in widths]
    )
    items = benchmark.select(
        "item_id", extract_terms(col("text").cast("string")).alias("terms")
    ).distinct()
    items = materialize(
        items.withColumn("item", monotonically_increasing_id()), "items"
    )
    return (
        items.filter(size(terms) >= min_item_words)
        .withColumn("width", least(size(terms), lit(shingle_words)))
        .withColumn("shingles", array_distinct(shingles))
        .withColumn("size", size("shingles"))
        .select("item", "item_id", "width", "size", inline("shingles"))
    )


def _item_sketches(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return each item's smallest hashes and the number of them `needed` for a document to be a candidate.

    Shingles shared by many items, such as prompt text, rank last. Otherwise each occurrence would join to all those items.
    """
    hash_counts = materialize(count_by_key(shingles, ["hash"], "n_items"), "popularity")
    item_window = Window.partitionBy("item")
    upper_bound = F.pow(lit(2), col("partition")) - 1
    n_hashes = least(
        col("size"), ceil(upper_bound * (1 - threshold)) + _EXTRA_SKETCH_HASHES
    )
    max_missing = ceil(col("size") * (1 - threshold))
    return (
        shingles.join(hash_counts, "hash")
        .withColumn("partition", length(F.bin("size")))
        .withColumn("rank", row_number().over(item_window.orderBy("n_items", "hash")))
        .filter(col("rank") <= n_hashes)
        .select(
            "hash",
            "item",
            "width",
            "partition",
            "size",
            (n_hashes - max_missing).alias("needed"),
        )
    )


def _document_sketch(partitions: list[Row], threshold: float) -> Column:
    def build_sketch(terms: Column, width: int) -> Column:
        limits = [
            when(
                meets_min_ratio(size(terms), threshold, lit(min_size)),
                lit(max_hash).cast("long"),
            )
            for partition_width, _, min_size, max_hash in partitions
            if partition_width == width
        ]
        hashes = ngrams(terms, width, xxhash64)
        return let(
            reduce(greatest, limits),
            lambda limit: F.filter(hashes, lambda value: value <= limit),
        )

    widths = sorted({partition.width for partition in partitions})
    if not widths:
        return array().cast("array<long>")
    return let(
        extract_terms(col("text")),
        lambda terms: concat(*[build_sketch(terms, width) for width in widths]),
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    shingles: DataFrame,
    widths: list[int],
    threshold: float,
) -> DataFrame:
    """Filter candidates by exact containment. Each document is shingled once, regardless of its candidate count."""
    text_shingles = let(
        extract_terms(col("text")),
        lambda terms: concat(*[ngrams(terms, width, spaced) for width in widths]),
    )
    candidate_docs = equi_join(
        texts,
        MaterializedLookup(candidates.select(*DOC_KEY_COLUMNS)).rows,
        DOC_KEY_COLUMNS,
        "left_semi",
        nulls_match=True,
    )
    doc_shingles = MaterializedLookup(shingles.select("shingle")).prefilter(
        candidate_docs.select(*DOC_KEY_COLUMNS, explode(text_shingles).alias("shingle"))
    )
    item_shingles = candidates.join(
        shingles.select("item", "item_id", "size", "shingle"), "item"
    )
    shared = equi_join(
        item_shingles,
        doc_shingles.distinct(),
        [*DOC_KEY_COLUMNS, "shingle"],
        "left_semi",
        nulls_match=True,
    )
    return (
        count_by_key(shared, [*DOC_KEY_COLUMNS, "item", "item_id", "size"], "n_shared")
        .filter(meets_min_ratio(col("n_shared"), threshold, col("size")))
        .select(
            *DOC_KEY_COLUMNS,
            "item_id",
            (col("n_shared") / col("size")).alias("containment")
        )
    )
