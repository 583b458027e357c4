"""Redact personal data (PII), and terms that could re-identify it, based on disclosure risk.

Masking an email address is of little use if its owner's surname appears next to it. Following Sanchez and Batet (2016),
a term discloses the fraction `PMI(entity, term) / IC(entity)` of an entity: 0 if the two are independent and 1 if the
term occurs only with the entity. Probabilities are estimated from document frequencies in the corpus itself.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    first,
    flatten,
    forall,
    inline,
    isnull,
    length,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
)

from reelmart.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    text_column,
    with_findings,
    working_space,
)
from reelmart.llm.expressions import TERM_PATTERN, let, index_range, extract_terms
from reelmart.llm.spans import (
    SpanRule,
    add_uncovered,
    find_rule_matches,
    replace_spans,
    span,
    matches_to_spans,
)
from reelmart.operators.joins import MaterializedLookup, lookup_join
from reelmart.operators.keys import count_by_key
from reelmart.runtime.scratch import materialize

REVEALING_TERM = "term"
_STEM_CHARS = 3


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, i: Column) -> Column:
            product = substring(reversed_digits, i + 1, 1).cast("int") * (i % 2 + 1)
            return acc + when(product > 9, product - 9).otherwise(product)

        n_digits = length(reversed_digits)
        return when(
            n_digits <= 19,
            aggregate(index_range(n_digits), lit(0), add_digit) % 10 == 0,
        ).otherwise(False)

    return let(reverse(_extract_digits(value)), passes_luhn)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking and stack
# overflows on long runs of letters or digits.
PII_RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        landmarks=("@",),
    ),
    SpanRule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    SpanRule("card", r"[0-9](?:[ -]?[0-9]){13,}+", _is_card_number),
    SpanRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        ("+",),
    ),
)


def sanitise(
    docs: DataFrame,
    rules: Sequence[SpanRule] = PII_RULES,
    max_disclosure: float = 0.9,
    min_texts: int = 2,
) -> DataFrame:
    """Return the documents with a redacted `text` and the `spans` of the original text that were replaced.

    Each match of `rules` is a protected entity and is replaced with a placeholder such as `<EMAIL>`. A term that
    discloses more than `max_disclosure` of an entity in the same document is generalised to its prefix ("kow*" for
    "Kowalski"), or removed if the prefix also discloses too much. The term and entity must co-occur in at least
    `min_texts` distinct texts, and more often than expected by chance anywhere in a corpus of this size. Entities found
    in fewer texts are pooled by kind. A name in the local part of an email address is not a chance co-occurrence, so
    one text is enough for it.

    Documents without entities are unchanged and have no spans. Ids do not affect the result and may be null. See the
    package documentation for how null texts, duplicate rows, empty tables and other columns are handled.
    """
    with working_space(docs) as persist_result:
        texts = select_keyed_texts(docs)
        pii_docs = materialize(
            texts.select(
                *DOC_KEY_COLUMNS, "text", inline(_extract_entities(col("text"), rules))
            ),
            "holders",
        )
        first_values = [
            first(name).alias(name) for name in ("text", "entities", "names")
        ]
        pii_texts = materialize(
            pii_docs.groupBy("variant").agg(
                count("*").alias("n_copies"), *first_values
            ),
            "texts",
        )

        revealing_terms = _find_revealing_terms(
            texts, pii_texts, max_disclosure, min_texts
        )
        term_spans = materialize(
            _find_term_spans(pii_texts, revealing_terms, rank=len(rules)), "terms"
        )
        spans = add_uncovered(col("spans"), coalesce("term_spans", array()))
        findings = (
            pii_docs.select(*DOC_KEY_COLUMNS, "spans")
            .dropDuplicates(DOC_KEY_COLUMNS)
            .join(term_spans, "variant", "left")
        )
        findings = persist_result(
            findings.select(*DOC_KEY_COLUMNS, spans.alias("spans"))
        )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        doc_spans = coalesce(finding["spans"], array())
        return {"text": replace_spans(text_column(), doc_spans), "spans": doc_spans}

    return with_findings(docs, findings, build_output_columns)


def _extract_entities(text: Column, rules: Sequence[SpanRule]) -> Column:
    """Return an array with one struct of `spans`, distinct `entities` and email local-part `names`.

    The array is empty if no rule matches.
    """

    def normalize_entities(matches: Column, kind: str) -> Column:
        values = transform(
            matches["value"], lambda value: regexp_replace(lower(value), "[ ()-]", "")
        )
        return transform(
            values, lambda value: struct(value.alias("entity"), lit(kind).alias("kind"))
        )

    def combine_matches(matches: Column) -> Column:
        spans = concat(
            *[
                matches_to_spans(matches[rank], rank, rule.kind)
                for rank, rule in enumerate(rules)
            ]
        )
        entities = array_distinct(
            concat(
                *[
                    normalize_entities(matches[i], rule.kind)
                    for i, rule in enumerate(rules)
                ]
            )
        )
        local_parts = transform(
            flatten(matches)["value"],
            lambda value: regexp_extract(value, "^([^@]*+)@", 1),
        )
        names = regexp_replace(concat_ws(" ", local_parts), r"[^\p{L}\p{M}]", " ")
        result = struct(
            sort_array(spans).alias("spans"),
            entities.alias("entities"),
            trim(names).alias("names"),
        )
        return F.filter(array(result), lambda finding: size(finding["spans"]) > 0)

    return let(
        array(*[find_rule_matches(text, rule) for rule in rules]), combine_matches
    )


def _generalize_term(term: Column) -> Column:
    """Return the term's prefix followed by "*", or null if the term is too short to mask usefully."""
    return when(
        length(term) > _STEM_CHARS + 1,
        concat(substring(term, 1, _STEM_CHARS), lit("*")),
    )


def _extract_vocabulary(text: Column) -> Column:
    """Return a text's distinct terms and their generalisations, which are scored for disclosure in the same way."""
    return let(
        array_distinct(extract_terms(text)),
        lambda terms: concat(
            terms, array_compact(array_distinct(transform(terms, _generalize_term)))
        ),
    )


def _find_entity_mentions(pii_texts: DataFrame, min_texts: int) -> DataFrame:
    """Materialize the distinct (variant, entity) rows. Entities too rare to score individually are pooled by kind."""
    mentions = pii_texts.select("variant", "n_copies", inline("entities"))
    counts = materialize(
        mentions.groupBy("entity").agg(count_distinct("variant").alias("n_texts")),
        "counts",
    )
    pooled = when(col("n_texts") < min_texts, concat(lit("any "), "kind")).otherwise(
        col("entity")
    )
    with_counts = lookup_join(mentions, counts, ["entity"])
    return materialize(
        with_counts.select("variant", "n_copies", pooled.alias("entity")).distinct(),
        "mentions",
    )


def _find_address_name_matches(pii_texts: DataFrame) -> DataFrame:
    """Materialize the co-occurrences of each term with email addresses whose local part contains it.

    All addresses containing the term count as one entity.
    """
    with_names = pii_texts.filter(col("names") != "")
    name_terms = _extract_vocabulary(col("names"))
    counts = (
        with_names.withColumn("term", explode(name_terms))
        .groupBy("term")
        .agg(F.sum("n_copies").alias("n_entity"))
    )
    matched_term = explode(
        array_intersect(name_terms, _extract_vocabulary(col("text")))
    ).alias("term")
    cooccurrences = lookup_join(
        materialize(with_names.select("variant", "n_copies", matched_term), "names"),
        counts,
        ["term"],
    )
    return materialize(
        cooccurrences.withColumn("entity", concat(lit("name "), "term")), "spelled"
    )


def _find_revealing_terms(
    texts: DataFrame, pii_texts: DataFrame, max_disclosure: float, min_texts: int
) -> DataFrame:
    """Materialize the (variant, term) rows where the term exceeds `max_disclosure` for an entity in that text."""
    mentions = _find_entity_mentions(pii_texts, min_texts)
    entities = mentions.groupBy("entity").agg(
        F.sum("n_copies").alias("n_entity"),
        count("*").alias("n_texts"),
        bit_xor("variant").alias("company"),
    )
    # Entities that always co-occur have identical statistics, so score only one. A directory page can have thousands.
    recurring = entities.filter(col("n_texts") >= min_texts).groupBy(
        "company", "n_entity"
    )
    recurring = materialize(
        recurring.agg(F.min("entity").alias("entity")).drop("company"), "entities"
    )
    text_entities = mentions.join(recurring, "entity").groupBy("variant")
    text_entities = text_entities.agg(
        collect_list(struct("entity", "n_entity")).alias("watched")
    )
    text_entities = materialize(
        pii_texts.drop("entities", "names").join(text_entities, "variant"), "watched"
    )
    cooccurrences = text_entities.withColumn(
        "term", explode(_extract_vocabulary(col("text")))
    ).select(
        "variant", "n_copies", "term", inline("watched"), lit(False).alias("is_spelled")
    )
    cooccurrences = cooccurrences.unionByName(
        _find_address_name_matches(pii_texts).withColumn("is_spelled", lit(True))
    )

    counts = F.sum("n_copies").alias("n_both"), count("*").alias("n")
    pairs = cooccurrences.groupBy("entity", "n_entity", "term", "is_spelled").agg(
        *counts
    )
    pairs = materialize(
        pairs.filter(col("is_spelled") | (col("n") >= min_texts)), "pairs"
    )
    doc_terms = texts.select(explode(_extract_vocabulary(col("text"))).alias("term"))
    frequencies = count_by_key(
        MaterializedLookup(pairs.select("term").distinct()).prefilter(doc_terms),
        ["term"],
        "n_term",
    )

    n_docs = max(texts.count(), 1)
    information_content = log(n_docs / col("n_entity"))
    pmi = information_content + log(col("n_both") / col("n_term"))
    is_significant = col("is_spelled") | (col("n") * pmi >= math.log(n_docs))
    is_revealing = (pmi > max_disclosure * information_content) & is_significant
    risky_pairs = pairs.join(materialize(frequencies, "frequencies"), "term").filter(
        is_revealing
    )
    risky_pairs = MaterializedLookup(risky_pairs.select("entity", "term")).rows
    return materialize(
        cooccurrences.join(risky_pairs, ["entity", "term"], "left_semi")
        .select("variant", "term")
        .distinct()
    )


def _find_term_spans(
    pii_texts: DataFrame, revealing_terms: DataFrame, rank: int
) -> DataFrame:
    """Return the `term_spans` of each text's revealing terms, including their replacements."""
    revealing_terms = MaterializedLookup(revealing_terms).rows
    occurrences = (
        pii_texts.join(revealing_terms, "variant", "left_semi")
        .select(
            "variant",
            inline(
                find_rule_matches(col("text"), SpanRule(REVEALING_TERM, TERM_PATTERN))
            ),
        )
        .withColumn("term", lower("value"))
        .join(revealing_terms, ["variant", "term"], "left_semi")
        .withColumn("stem", _generalize_term(col("term")))
        .join(
            revealing_terms.toDF("variant", "stem").withColumn(
                "stem_reveals", lit(True)
            ),
            ["variant", "stem"],
            "left",
        )
    )
    replacement = coalesce(when(isnull("stem_reveals"), col("stem")), lit("<REMOVED>"))
    term_span = span(col("start"), col("end"), rank, REVEALING_TERM, replacement)
    return occurrences.groupBy("variant").agg(
        collect_list(term_span).alias("term_spans")
    )
