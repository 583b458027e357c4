"""Tests for PII redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import re
from collections import Counter
from random import Random

from pyspark.sql.functions import col, inline

from reelmart.llm.personal_data import sanitise
from reelmart.llm.spans import span_summary
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, generate_prose, with_clashing_columns


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_checksum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def test_base_spans_match_reference_regexes(spark):
    rng = Random(1)
    fragments = [
        *"a@.+ -_1\U0001f3ac",
        "b.c",
        "0255",
        "256",
        "1.2",
        "4111 1111 1111 1111",
        "+1 (555) 010",
        "1.2.3",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(1_500)
    ]
    expected = []
    for doc_id, text in rows:
        matches_by_rule = [
            [m for m in re.finditer(pattern, text) if is_valid(m[0])]
            for pattern, is_valid in REFERENCE_PII_RULES.values()
        ]
        spans = sorted(
            (m.start(), rank, m.end())
            for rank, matches in enumerate(matches_by_rule)
            for m in matches
        )
        serialized_spans = ",".join(
            f"{list(REFERENCE_PII_RULES)[rank]}:{start}:{end}"
            for start, rank, end in spans
        )
        expected.append(
            (
                doc_id,
                *map(len, matches_by_rule),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    summary = span_summary(col("spans"), list(REFERENCE_PII_RULES))[:-1]
    assert_same_rows(
        sanitise(documents(spark, rows)).select("doc_id", *summary), expected
    )
    assert all(sum(row[column] for row in expected) > 10 for column in range(1, 5))


def test_generalises_or_redacts_names_that_identify_an_email_address(spark):
    rows = [
        (doc_id, f"{generate_prose(doc_id, 20)} write to kowtow about it")
        for doc_id in range(60)
    ]
    rows += [
        (100 + n, f"Write to Zyxia Kowalski (zk@example.org) about case{n}")
        for n in range(4)
    ]
    rows += [
        (200, "Quentin, write to once@example.org"),
        (201, "Quentin, write to once@example.org"),
    ]
    texts = dict(sanitise(documents(spark, rows)).select("doc_id", "text").collect())
    assert texts[101] == "Write to <REMOVED> kow* (<EMAIL>) about case1"
    assert texts[200] == "Quentin, write to <EMAIL>"
    assert all(texts[doc_id] == text for doc_id, text in rows[:60])


def test_assesses_disclosure_risk_for_single_occurrence_entities(spark):
    # All names, addresses and numbers are synthetic.
    cases = [
        ("Zyxia Kowalski: zyxia-kowalski7@example.org", "<REMOVED> kow*: <EMAIL>"),
        ("write to write@example.org", "write to <EMAIL>"),
        *[
            (
                f"write to Quorra{n} Vexley at +1 555 010 019{n}",
                f"write to Quorra{n} vex* at <PHONE>",
            )
            for n in range(3)
        ],
    ]
    clean_texts = [
        f"{generate_prose(seed, 20)} write to kowtow at vexing" for seed in range(60)
    ]
    cases += zip(clean_texts, clean_texts)
    result = sanitise(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert_same_rows(
        result.select("doc_id", "text"),
        [(doc_id, text) for doc_id, (_, text) in enumerate(cases)],
    )


def test_quasi_identifiers_match_brute_force(spark, large):
    rng, docs = Random(2), []
    for doc_id in range(300):
        people = rng.sample(range(12), rng.choice([0, 0, 1, 2]))
        terms = [
            f"t{rng.choice([person, person, rng.randrange(40)])}" for person in people
        ]
        terms += [f"t{rng.randrange(6, 40)}"]
        docs.append(({f"10.0.0.{person}" for person in people}, {*terms, f"u{doc_id}"}))
    doc_freq = Counter(item for entities, terms in docs for item in entities | terms)
    cooccurrences = Counter(
        (entity, term)
        for entities, terms in docs
        for entity in entities
        for term in terms
    )

    def is_quasi_identifier(term, entity):
        pmi = math.log(
            300 * cooccurrences[entity, term] / (doc_freq[entity] * doc_freq[term])
        )
        is_significant = cooccurrences[entity, term] >= 2 and cooccurrences[
            entity, term
        ] * pmi >= math.log(300)
        return is_significant and pmi > 0.8 * math.log(300 / doc_freq[entity])

    texts = [" ; ".join(sorted(entities | terms)) for entities, terms in docs]
    expected = {
        (doc_id, t)
        for doc_id, (entities, terms) in enumerate(docs)
        for t in terms
        for e in entities
        if is_quasi_identifier(t, e)
    }
    spans = sanitise(documents(spark, enumerate(texts)), max_disclosure=0.8).select(
        "doc_id", inline("spans")
    )
    actual = [
        (row.doc_id, texts[row.doc_id][row.start : row.end])
        for row in spans.collect()
        if row.kind == "term"
    ]
    assert len(expected) > 20
    assert_same_rows(actual, expected)


def test_handles_edge_case_rows(spark):
    long_non_match = "x" * 100_000 + "@ " + "7" * 100_000
    cases = [
        (
            1,
            "\ufeff\U0001f3ac 10.0.0.1@example.org, 10.0.0.2\ufeff!",
            "\ufeff\U0001f3ac <EMAIL>, <IP>\ufeff!",
        ),
        (2, "call +1 555 010 0199", "call <PHONE>"),
        (2, "call +1 555 010 0199", "call <PHONE>"),
        (2, "same id", "same id"),
        (None, "4111-1111-1111-1111", "<CARD>"),
        (4, None, None),
        (5, "", ""),
        (6, f"{long_non_match} end@example.org", f"{long_non_match} <EMAIL>"),
        (
            7,
            " ".join(f"é user{n}@example.org" for n in range(5_000)),
            " ".join(["é <EMAIL>"] * 5_000),
        ),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    result = sanitise(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "text"), [(doc_id, text) for doc_id, _, text in cases]
    )
    assert sanitise(documents(spark, [])).count() == 0
