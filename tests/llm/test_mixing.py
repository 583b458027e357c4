from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from reelmart.llm.mixing import cycling_weights, fixed_weights, mix_sources
from reelmart.runtime.session import session_settings
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_unique_words,
    with_clashing_columns,
    words,
)


def test_every_prefix_tracks_target_proportions_regardless_of_partitioning(
    spark, large
):
    rng = Random(1)
    sources = ["web"] * 400 + ["books"] * 120 + ["code"] * 10 + ["unlisted"] * 10
    rows = [
        (doc_id, generate_unique_words("w", rng.randint(1, 20)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    code_cap = 3 * sum(len(words(row[1])) for row in rows if row[3] == "code")
    targets = {
        "web": (4_000 - code_cap) / 3,
        "books": (4_000 - code_cap) * 2 / 3,
        "code": code_cap,
        "unlisted": 0,
    }

    def build_mix(docs):
        return mix_sources(
            docs, fixed_weights({"web": 1, "books": 2, "code": 5}), budget=4_000
        )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mix = build_mix(documents(spark, rows).repartition(5))
    sampled_rows = mix.documents().orderBy("position").collect()
    sizes = [len(words(row.text)) for row in sampled_rows]
    words_by_source = Counter()
    assert [row.position for row in sampled_rows] == [
        0,
        *accumulate(sizes[:-1]),
    ] and 3_980 < sum(sizes) <= 4_000
    for row, size in zip(sampled_rows, sizes):
        words_by_source[row.source] += size
        assert all(
            abs(words_by_source[source] - words_by_source.total() * target / 4_000) < 40
            for source, target in targets.items()
        )
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    epochs = [row.epoch for row in sampled_rows if row.source == "books"]
    assert epochs == sorted(epochs)

    sample_counts = Counter(row.doc_id for row in sampled_rows)
    usage = (
        build_mix(documents(spark, rows[::-1]))
        .usage()
        .select("doc_id", "target", "taken")
    )
    assert_same_rows(
        usage,
        [
            (doc_id, float(targets[src]), sample_counts[doc_id] * len(words(text)))
            for doc_id, text, _, src in rows
        ],
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    """Weights in code point order are B 1, a 2, é 3 and null 1. Source é hits its cap first, then source a."""
    sizes = {"a": 11, None: 30, "é": 1, "B": 58}
    rows = [
        (i * 100 + n, "word", "en", source)
        for i, source in enumerate(sizes)
        for n in range(sizes[source])
    ]
    usage = mix_sources(documents(spark, rows), cycling_weights([1, 2, 3])).usage()
    expected = [
        ("é", 1, 3.0, 3),
        ("a", 11, 33.0, 33),
        ("B", 58, 32.0, 32),
        (None, 30, 32.0, 32),
    ]
    assert_same_rows(
        usage.groupBy("source", "source_size", "target").sum("taken"), expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "twice over"),
        (1, "twice over"),
        (1, "same id"),
        (None, "no id"),
        (2, None),
        (3, " "),
    ]
    rows += [(4, "w " * 50_000)]
    docs = with_clashing_columns(documents(spark, [(*row, None, None) for row in rows]))
    mix = mix_sources(docs, cycling_weights([1]))
    expected = [
        (doc_id, None, len(words(text)), 50_008, 50_008.0, len(words(text)))
        for doc_id, text in rows
    ]
    assert_same_rows(mix.usage(), expected)
    assert mix.documents().columns == [*docs.columns, "epoch"]
    assert_same_rows(
        mix.documents().select("doc_id", "text"), [row for row in rows if words(row[1])]
    )


def test_rejects_zero_max_epochs(spark):
    with pytest.raises(ValueError, match="at least one epoch"):
        mix_sources(documents(spark, []), cycling_weights([1]), max_epochs=0)
