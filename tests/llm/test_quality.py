import re
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql.functions import array, avg, col, inline

from reelmart.llm.jobs import quality_verdicts, read_table
from reelmart.llm.quality import evaluate_quality, text_statistics
from reelmart.llm.robust import fit_mcd
from reelmart.operators.rows import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_unique_words,
    generate_prose,
    with_clashing_columns,
    words,
)


def expected_quality_counts(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    windows = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\n",
        "É#",
        "\U0001f3ac ",
        " \n",
        "\r\n",
        "\xa0",
        "|\x0b",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(200)
    ]
    stats = documents(spark, rows).select(
        "doc_id", inline(array(text_statistics(col("text"))))
    )
    assert_same_rows(
        stats.select(stats.columns[:6]),
        [(doc_id, *expected_quality_counts(text)) for doc_id, text in rows],
    )


def test_mcd_estimate_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 240.0], [240.0, 225.0]])
    inliers = rng.multivariate_normal([10, -5], covariance, 2_000)
    groups = {
        "mixed": [*inliers, *rng.normal([90, -90], 5, (1_000, 2))],
        "constant": [np.ones(2)] * 3,
    }
    rows = [(name, list(x)) for name, members in groups.items() for x in members]
    points = create_literal_df(spark, rows, "group string, x array<double>")
    constant_fit, mixed_fit = fit_mcd(points, 2, support=0.6).orderBy("group").collect()
    np.testing.assert_allclose(mixed_fit.centre, inliers.mean(axis=0), atol=1)
    np.testing.assert_allclose(
        np.linalg.inv(np.reshape(mixed_fit.precision, (2, 2))),
        np.cov(inliers.T),
        rtol=0.1,
    )
    assert (constant_fit.centre, constant_fit.precision) == ([1, 1], [1, 0, 0, 1])


def test_verdicts_agree_with_held_out_labels(spark, large_data):
    labelled_verdicts = quality_verdicts(spark, large_data).join(
        read_table(spark, large_data, "labels"), "doc_id"
    )
    pass_rates = (
        labelled_verdicts.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rate_by_label = dict(pass_rates.collect())
    assert pass_rate_by_label[1] > 0.995 and pass_rate_by_label[0] < 0.02


def test_evaluates_quality_per_source_and_handles_edge_case_rows(spark):
    def generate_table_text(seed):
        return generate_prose(seed, 100).replace(" ", " | ")

    baseline_rows = [
        (doc_id, generate_prose(doc_id, 30 + doc_id), "en", "web")
        for doc_id in range(60)
    ]
    baseline_rows += [
        (doc_id, generate_table_text(doc_id), "en", None) for doc_id in range(100, 140)
    ]
    text_at_threshold = " ".join(
        words(generate_prose("limit", 45)) + words(generate_prose("limit", 45))[:5]
    )
    cases = [
        ((200, generate_table_text(200), "en", "web"), False, False),
        ((201, generate_prose(201, 100), "en", None), False, False),
        ((202, generate_prose(202, 100).upper(), "en", "small"), False, False),
        ((203, generate_prose(203, 40_000), None, None), False, True),
        ((None, generate_prose(204, 10), "en", "web"), False, True),
        ((205, text_at_threshold, "en", "web"), False, True),
        ((205, text_at_threshold, "en", "web"), False, True),
        (
            (
                206,
                f"{generate_unique_words('w', 44)} {generate_unique_words('w', 5)}",
                "en",
                "web",
            ),
            True,
            False,
        ),
        ((207, generate_prose(207, 9), "en", "web"), True, False),
        ((208, None, "de", "web"), True, False),
        ((209, "", "en", "web"), True, False),
    ]
    docs = with_clashing_columns(
        documents(spark, baseline_rows + [row for row, _, _ in cases])
    )
    expected = [(row[0], False, True) for row in baseline_rows] + [
        (row[0], *verdict) for row, *verdict in cases
    ]
    assert_same_rows(
        evaluate_quality(docs, min_group_size=30).select(
            "doc_id", "base_failed", "kept"
        ),
        expected,
    )
