import pytest
from pyspark.sql.functions import col, concat_ws, when

from reelmart.llm.jobs import license_scan, read_table
from reelmart.llm.license_notices import generate_labelled_paragraphs
from reelmart.llm.licenses import LicenseModel, find_licenses, license_report
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import documents, generate_prose, with_clashing_columns


@pytest.fixture(scope="module")
def model(spark):
    return LicenseModel.train(
        spark,
        generate_labelled_paragraphs(120, [generate_prose(n, 30) for n in range(300)]),
    )


def test_model_is_accurate_and_calibrated_on_held_out_paragraphs(spark, model):
    examples = generate_labelled_paragraphs(
        30, [generate_prose(-n, 30) for n in range(100)], seed=1
    )
    rows = license_report(
        documents(spark, enumerate(text for _, text in examples)), model
    ).collect()
    assert sum(row.license == examples[row.doc_id][0] for row in rows) > 0.95 * len(
        rows
    )
    scored_rows = [row for row in rows if row.probability]
    assert abs(
        sum(
            row.probability - (row.license == examples[row.doc_id][0])
            for row in scored_rows
        )
    ) < 0.04 * len(scored_rows)


def test_classifies_unseen_phrasings(spark, model):
    cases = {
        "The code in this repository is made available under the MIT license.": "mit",
        "You may copy it under the\n * terms of the GNU Lesser General Public License 2.1.": "lgpl",
        "Photo by Ann Example, CC BY-SA 2.0, via a picture archive": "cc-by-sa",
        "© 2021 Example Press. All Rights Reserved": "proprietary",
        "This library is licensed under the Zebra Research Licence.": "unknown",
        "The pilot lost her license after the flight.": "none",
        "The general public may visit the reserved wing.": "none",
    }
    report = license_report(documents(spark, enumerate(cases)), model)
    assert_same_rows(report.select("doc_id", "license"), enumerate(cases.values()))


def test_detects_exactly_the_licenses_named_in_stored_corpus(spark, medium_data):
    family_by_phrase = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General": "gpl",
        "MIT License": "mit",
    }
    family_by_phrase["All rights reserved"] = "proprietary"
    families_col = concat_ws(
        ",",
        *[
            when(col("text").contains(phrase), family)
            for phrase, family in family_by_phrase.items()
        ],
    )
    expected = read_table(spark, medium_data).select("doc_id", families_col)
    assert_same_rows(
        license_scan(spark, medium_data).select("doc_id", "families"), expected
    )


def test_scan_is_single_projection_with_model_as_literal(spark, model, small_data):
    plan = physical_plan(license_report(read_table(spark, small_data), model))
    assert plan.count("FileScan") == 1
    assert [
        operator
        for operator in ("Exchange", "Join", "Python", "from_json")
        if operator in plan
    ] == []


def test_statements_are_indexed_by_paragraph_and_deduplicated(spark, model):
    text = "Other text.\nReleased under the\nterms of the MIT License.\nAll rights reserved."
    statements = find_licenses(
        documents(spark, [(1, text), (1, text), (2, None)]), model
    )
    assert_same_rows(
        statements.select("doc_id", "paragraph", "family"),
        [(1, 1, "mit"), (1, 2, "proprietary")],
    )


def test_handles_edge_case_rows(spark, model):
    dual_license_text = "Released under the MIT License.\nOther text.\nLicensed under the Apache License, Version 2.0."
    cases = [
        (
            1,
            f"{generate_prose('long', 50_000)}\nAll rights reserved.",
            "proprietary",
            1,
        ),
        (2, dual_license_text, "apache,mit", 2),
        (2, dual_license_text, "apache,mit", 2),
        (None, dual_license_text, "apache,mit", 2),
        (2, "same id", "", 0),
        (4, None, "", 0),
        (5, "", "", 0),
    ]
    report = license_report(
        with_clashing_columns(documents(spark, [case[:2] for case in cases])), model
    )
    assert_same_rows(
        report.select("doc_id", "families", "n_statements"),
        [(doc_id, *rest) for doc_id, _, *rest in cases],
    )
    assert (
        report.filter("n_statements = 2")
        .select("license", "probability")
        .distinct()
        .count()
        == 1
    )
    assert license_report(documents(spark, [])).count() == 0
