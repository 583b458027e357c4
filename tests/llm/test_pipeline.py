"""End-to-end tests for the corpus pipeline. The password in the test data is fake."""

import pytest

import corpus_pipeline
from reelmart.operators.rows import create_literal_df
from reelmart.runtime.scratch import materialize
from tests.llm.corpora import documents, generate_prose, with_clashing_columns

ITEM = generate_prose("item", 30)


@pytest.fixture
def folder(spark, tmp_path):
    create_literal_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_handles_its_bad_documents_and_preserves_clean_ones(spark, folder):
    clean_texts = {
        doc_id: generate_prose(doc_id, 60 + doc_id) for doc_id in range(40)
    } | {None: generate_prose("no id", 80), 40: generate_prose("long", 20_000)}
    bad_texts_by_stage = {
        "quality_rules": {
            100: None,
            101: "",
            102: generate_prose(102, 80).upper(),
            103: "spam " * 50,
        },
        "near_duplicates": {200: clean_texts[5], 201: f"{clean_texts[30]} Postscript."},
        "decontamination": {300: f"{generate_prose(300, 200)} {ITEM}"},
        "secret_scan": {400: f"{generate_prose(400, 100)} password=made-up-42"},
    }
    expected = clean_texts | {
        doc_id: text
        for cases in bad_texts_by_stage.values()
        for doc_id, text in cases.items()
    }
    docs = with_clashing_columns(
        documents(
            spark,
            [(*row, None, None) for row in [*expected.items(), (7, clean_texts[7])]],
        )
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in bad_texts_by_stage[name]
        }
        expected |= (
            {400: f"{generate_prose(400, 100)} <SECRET>"}
            if name == "secret_scan"
            else {}
        )
        assert (
            docs.dtypes == input_dtypes
            and dict(docs.select("doc_id", "text").collect()) == expected
        )

    mixed = corpus_pipeline.mix(spark, docs, folder).collect()
    assert len(mixed) == len(expected) and all(
        row.n_chars == len(expected[row.doc_id]) for row in mixed
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    empty_docs = documents(spark, [])
    empty_docs.write.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.collect() == [] and mixed.columns == [
        *empty_docs.columns,
        "position",
        "epoch",
    ]
