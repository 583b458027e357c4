from random import Random

import pytest

from reelmart.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from reelmart.operators import joins
from reelmart.operators.rows import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, generate_unique_words, with_clashing_columns


def benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


@pytest.mark.parametrize(
    "threshold, max_broadcast_bytes", [(0.75, joins.MAX_BROADCAST_BYTES), (0.4, 0)]
)
def test_detected_items_match_brute_force(
    spark, large, monkeypatch, threshold, max_broadcast_bytes
):
    def get_shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    def add_noise(text):
        rate = rng.choice([0, 0.02, 0.05, 0.2])
        return " ".join(
            "noise" if rng.random() < rate else word for word in text.split()
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = Random(3)
    items = [
        (
            item_id,
            f"which of the following is {generate_unique_words(f'q{item_id}x', item_id**2 // 4)}",
        )
        for item_id in range(30)
    ]
    rows = [
        (
            doc_id,
            " filler ".join(
                add_noise(text) for _, text in rng.sample(items, doc_id % 4)
            ),
        )
        for doc_id in range(100)
    ]
    shingles_by_item = {item_id: get_shingles(text) for item_id, text in items}
    containment_scores = [
        (doc_id, item_id, len(get_shingles(text) & shingles) / len(shingles))
        for doc_id, text in rows
        for item_id, shingles in shingles_by_item.items()
    ]
    matches = find_benchmark_items(
        documents(spark, rows), benchmark(spark, items), threshold
    )
    assert_same_rows(
        matches.drop("variant"),
        [row for row in containment_scores if row[2] >= threshold],
    )


def test_handles_edge_case_rows(spark):
    item = generate_unique_words("q", 12)
    items = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, "Name three moons"),
            (3, "yes"),
            (4, None),
            (5, ""),
        ],
    )
    cases = [
        (
            1,
            f'{generate_unique_words("w", 40_000)} "{item.upper().replace(" ", ", ")}"!',
            1,
            1.0,
        ),
        (2, generate_unique_words("q", 10), 1, 0.75),
        (2, generate_unique_words("q", 10), 1, 0.75),
        (2, generate_unique_words("q", 9), 0, 0.0),
        (None, f"name three moons: {item}", 2, 1.0),
        (5, "yes, name three", 0, 0.0),
        (6, None, 0, 0.0),
        (7, "", 0, 0.0),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    assert_same_rows(
        contamination_report(docs, items),
        [(doc_id, n > 0, n, containment) for doc_id, _, n, containment in cases],
    )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"), [case[:2] for case in cases if not case[2]]
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert_same_rows(
        contamination_report(documents(spark, [(1, "text")]), benchmark(spark, [])),
        [(1, False, 0, 0.0)],
    )
