from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import near_duplicates
from reelmart.llm.minhash import shingle_sets, signatures, sketch_texts
from reelmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, generate_unique_words, with_clashing_columns


def brute_force_clusters(rows, is_candidate_pair=lambda a, b: True):
    def get_shingles(text):
        words = text.encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    shingles, labels = {doc_id: get_shingles(text) for doc_id, text in rows}, {
        doc_id: doc_id for doc_id, _ in rows
    }
    for a, b in combinations(shingles, 2):
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ) and is_candidate_pair(a, b):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def generate_near_duplicates(seed, n_docs):
    """Generate texts by changing up to three words of earlier ones, so many pairs are near the similarity threshold."""
    rng = Random(seed)
    texts = [generate_unique_words(prefix, 70).split() for prefix in "ab"]
    while len(texts) < n_docs:
        texts.append(list(rng.choice(texts)))
        for i in rng.sample(range(70), rng.choice([0, 1, 2, 2, 3])):
            texts[-1][i] = f"new{len(texts)}"
    return list(zip(rng.sample(range(1_000), n_docs), map(" ".join, texts)))


def test_clusters_match_brute_force(spark, large):
    rows = generate_near_duplicates(1, 120)
    assert_same_rows(
        near_duplicate_classes(documents(spark, rows)).drop("variant"),
        brute_force_clusters(rows),
    )


def test_finds_all_links_within_bucket_regardless_of_hub(spark, monkeypatch):
    """A single one-row LSH band puts the texts in a few large buckets whose hubs match almost none of their members."""
    monkeypatch.setattr(near_duplicates, "_BLOCK_SETS", 8)
    rows = generate_near_duplicates(2, 150)
    (sketches,) = sketch_texts(
        [pa.record_batch({"text": [text for _, text in rows]})], 5, 1, 1
    )
    bucket_by_doc = dict(
        zip([doc_id for doc_id, _ in rows], sketches["bands"].to_pylist())
    )
    clusters = near_duplicate_classes(documents(spark, rows), n_bands=1, band_rows=1)
    assert_same_rows(
        clusters.drop("variant"),
        brute_force_clusters(rows, lambda a, b: bucket_by_doc[a] == bucket_by_doc[b]),
    )


def test_shared_boilerplate_and_large_clusters_leave_no_stragglers(spark, monkeypatch):
    original_straggler_links = near_duplicates._straggler_links
    straggler_counts = []

    def spy_straggler_links(members, *args):
        straggler_counts.append(members.filter("label != group").count())
        return original_straggler_links(members, *args)

    monkeypatch.setattr(near_duplicates, "_straggler_links", spy_straggler_links)
    boilerplate_rows = [
        (
            doc_id,
            f"{generate_unique_words('common', 40)} {generate_unique_words(f'own{doc_id}-', 12)}",
        )
        for doc_id in range(2_000)
    ]
    near_duplicate_rows = [
        (doc_id, f"{generate_unique_words('copied', 60)} own{doc_id}")
        for doc_id in range(2_000, 4_000)
    ]
    assert (
        near_duplicate_classes(documents(spark, boilerplate_rows + near_duplicate_rows))
        .filter("kept")
        .count()
        == 2_001
    )
    assert straggler_counts == [0]


@pytest.mark.parametrize("n_words", [7, 40, 700])
def test_minhash_estimates_jaccard_similarity_even_with_mostly_empty_bins(n_words):
    texts = [
        generate_unique_words(f"w{pair}-", n_words, start)
        for pair in range(300)
        for start in (0, n_words // 7)
    ]
    bins = signatures(*shingle_sets(pa.array(texts), 1), n_bins=160)
    similarity = (n_words - n_words // 7) / (n_words + n_words // 7)
    assert np.mean(bins[::2] == bins[1::2]) == pytest.approx(similarity, abs=0.01)


def test_handles_edge_case_rows(spark):
    cases = [
        (1, generate_unique_words("a", 11), 7, 1),
        (2, generate_unique_words("A", 11, 1).replace(" ", "\t\n"), 7, 1),
        (3, generate_unique_words("b", 10), 6, 3),
        (4, generate_unique_words("b", 10, 1), 6, 4),
        (5, "Two words", 1, -6),
        (-6, " two  WORDS ", 1, -6),
        (-6, " two  WORDS ", 1, -6),
        (None, "two words", 1, None),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (9, None, 0, 9),
        (10, "", 0, 10),
        (11, " ", 0, 11),
        (12, generate_unique_words("w", 50_000), 49_996, 12),
        (13, generate_unique_words("w", 50_000, 5_000), 49_996, 12),
        (14, generate_unique_words("w", 20_000), 19_996, 14),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    expected = [
        (doc_id, size, label, doc_id == label) for doc_id, _, size, label in cases
    ]
    assert_same_rows(near_duplicate_classes(docs).drop("variant"), expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        {(doc_id,) for doc_id, _, _, is_kept in expected if is_kept},
    )
