"""Test both passage deduplication methods against a brute-force search over all windows."""

from functools import partial
from itertools import groupby
from random import Random

import pytest

from reelmart.llm.suffix_dedup import remove_repeats_by_suffix_array
from reelmart.llm.window_dedup import remove_repeated_windows
from reelmart.runtime.session import session_settings
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    generate_unique_words,
    with_clashing_columns,
    words,
)

parametrize_dedup_methods = pytest.mark.parametrize(
    "remove", [remove_repeated_windows, remove_repeats_by_suffix_array]
)


def brute_force_remove_repeats(rows, width):
    def get_windows(text):
        tokens = words(text)
        return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]

    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_window |= dict.fromkeys(get_windows(text), doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, window in enumerate(get_windows(text))
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words(text))), removed_positions.__contains__
            )
            if is_removed
        ]
        remaining_words = [
            word for i, word in enumerate(words(text)) if i not in removed_positions
        ]
        yield doc_id, remaining_words, [
            {"start": run[0], "end": run[-1] + 1} for run in removed_runs
        ], len(removed_positions)


def collect_tokenized_rows(df):
    rows = collect_rows(df.select("doc_id", "text", "removed_spans", "n_removed"))
    return [(doc_id, words(text), *rest) for doc_id, text, *rest in rows]


@pytest.mark.parametrize(
    "remove, width",
    [
        (partial(remove_repeated_windows, window=9), 9),
        (partial(remove_repeated_windows, window=1), 1),
        (partial(remove_repeats_by_suffix_array, min_words=9, seed_words=3), 9),
        (
            partial(
                remove_repeats_by_suffix_array, min_words=9, seed_words=2, bucket_size=5
            ),
            9,
        ),
        (partial(remove_repeats_by_suffix_array, min_words=8, seed_words=8), 8),
    ],
)
def test_dedup_matches_brute_force_on_small_vocabulary(spark, large, remove, width):
    rng = Random(width)
    doc_ids = rng.sample(range(-100, 100), 80)
    rows = [
        (doc_id, " ".join(rng.choices("abé", k=rng.randint(0, 90))))
        for doc_id in doc_ids
    ]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf):
        assert_same_rows(
            collect_tokenized_rows(remove(documents(spark, rows))),
            brute_force_remove_repeats(rows, width),
        )


@parametrize_dedup_methods
def test_handles_edge_case_rows(spark, remove):
    passage = generate_unique_words("p", 50)
    long_text = generate_unique_words("w", 60_000)
    rows = [
        (7, f"before {passage} after"),
        (9, f"  other\n{passage.replace(' ', chr(9) + ' ')}\r\nend"),
        (9, f"  other\n{passage.replace(' ', chr(9) + ' ')}\r\nend"),
        (9, f"{passage} under a shared id"),
        (7, passage),
        (8, generate_unique_words("p", 49)),
        (10, passage.upper()),
        (11, passage.replace(" ", "\xa0")),
        (None, passage),
        (12, None),
        (13, ""),
        (14, " \n "),
        (15, "again " * 500),
        (16, "again " * 70),
        (17, long_text),
        (18, f"{generate_unique_words('w', 55, 59_945)} tail"),
    ]
    assert_same_rows(
        collect_tokenized_rows(remove(documents(spark, rows))),
        brute_force_remove_repeats(rows, 50),
    )


@parametrize_dedup_methods
def test_preserves_whitespace_and_other_columns(spark, remove):
    passage = generate_unique_words("p", 60)
    docs = with_clashing_columns(
        documents(
            spark, [(1, passage), (2, f" Title\n\n{passage}\nEnd\tmark\n"), (3, None)]
        )
    )
    result = remove(docs)
    assert result.columns == [*docs.columns, "removed_spans"]
    expected = [
        (passage, "mine", 0),
        (" Title\n\nEnd\tmark\n", "mine", 60),
        (None, "mine", 0),
    ]
    assert_same_rows(result.select("text", "variant", "n_removed"), expected)


@parametrize_dedup_methods
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, remove, rows):
    assert_same_rows(
        collect_tokenized_rows(remove(documents(spark, rows))),
        brute_force_remove_repeats(rows, 50),
    )
