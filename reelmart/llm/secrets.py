"""Credential detection and masking with three fixed regexes, plus a conditional random field for what they miss."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
)

from reelmart.llm.corpus import sample_lines, text_column
from reelmart.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from reelmart.llm.expressions import let
from reelmart.llm.secret_examples import Example, generate_synthetic_examples
from reelmart.llm.secret_tokens import Tokens
from reelmart.llm.spans import (
    SpanRule,
    add_uncovered,
    find_rule_matches,
    replace_spans,
    matches_to_spans,
)
from reelmart.llm.word_arrays import build_list_array, get_chunk_slices, find_runs

TAGGED = "tagged"
PLACEHOLDER = "<SECRET>"

_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    SpanRule(
        "assign",
        _ASSIGNMENT,
        lambda match: length(regexp_extract(match, _ASSIGNMENT, 1)) >= 6,
        (":", "="),
    ),
    SpanRule("access", "AKIA[A-Z0-9]{16,}", landmarks=("AKIA",)),
    SpanRule("hex", "[0-9a-f]{24,}"),
)

_MIN_WORD_COUNT = 8
_BACKGROUND_CHARS = 100


@dataclass(frozen=True)
class SecretTagger:
    """A BIO (begin, inside, outside) token tagger for secrets. Words in `vocabulary` get their own lexical features."""

    crf: Crf
    vocabulary: pa.Array

    @classmethod
    def train(cls, examples: Sequence[Example]) -> "SecretTagger":
        """Fit a tagger on texts labelled with the code point spans of their secrets."""
        tokens = Tokens.of(pa.array([text for text, _ in examples]))
        tags = np.full(len(tokens.codes), OUTSIDE)
        for text_start, (text, spans) in zip(tokens.text_starts, examples):
            for span in spans:
                start, end = (
                    text_start + len(text[:position].encode()) for position in span
                )
                start_token = np.searchsorted(tokens.ends, start, "right")
                end_token = np.searchsorted(tokens.starts, end)
                tags[start_token:end_token] = INSIDE
                tags[start_token] = BEGIN
        counts = pc.value_counts(pc.ascii_lower(tokens.types).take(tokens.codes))
        vocabulary = counts.field("values").filter(
            pc.greater_equal(counts.field("counts"), _MIN_WORD_COUNT)
        )
        tables, n_features = tokens.features(vocabulary)
        return cls(
            fit_crf(tables, tags, tokens.per_text[tokens.per_text > 0], n_features),
            vocabulary,
        )

    @classmethod
    def for_corpus(cls, docs: DataFrame, n_examples: int = 2_400) -> "SecretTagger":
        """Train on `n_examples` synthetic examples, with sampled corpus lines that match no pattern as context."""
        lines = sample_lines(docs, n_examples, _BACKGROUND_CHARS)
        clean_lines = [
            line
            for line in lines
            if not any(re.search(rule.pattern, line) for rule in SECRET_PATTERNS)
        ]
        return cls.train(generate_synthetic_examples(n_examples, clean_lines))

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return the `start` and `end` code point offsets of the secrets in each text. Texts must not be null."""
        tokens = Tokens.of(texts)
        tags = self.crf.decode(
            self.crf.emissions(tokens.features(self.vocabulary)[0]), tokens.per_text
        )
        tagged_idx = np.flatnonzero(tags != OUTSIDE)
        text_idx = (
            np.searchsorted(tokens.text_starts, tokens.starts[tagged_idx], "right") - 1
        )
        run_starts, n_tokens = find_runs(
            tagged_idx - np.arange(len(tagged_idx)),
            np.cumsum(tags[tagged_idx] == BEGIN),
            text_idx,
        )
        byte_bounds = (
            tokens.starts[tagged_idx[run_starts]],
            tokens.ends[tagged_idx[run_starts] + n_tokens - 1],
        )
        positions = [
            tokens.code_points(offsets, text_idx[run_starts]).astype(np.int32)
            for offsets in byte_bounds
        ]
        spans = pa.StructArray.from_arrays(positions, ["start", "end"])
        return build_list_array(
            np.bincount(text_idx[run_starts], minlength=len(texts)), spans
        )


def mask_secrets(
    docs: DataFrame,
    tagger: SecretTagger | None = None,
    spans_column: str | None = "spans",
) -> DataFrame:
    """Replace every secret in `text` with `<SECRET>` and record the original spans in `spans_column`.

    Matches of `SECRET_PATTERNS` are always masked; an assignment's span includes the variable name. The tagger, trained
    on this corpus by default, adds spans that the patterns do not cover. Each row is tagged independently and in full,
    without a shuffle, so ids may be null or duplicated. See the package docstring for the handling of null texts, empty
    tables and other columns.
    """
    tagger = tagger or SecretTagger.for_corpus(docs)

    @arrow_udf("array<struct<start: int, end: int>>")
    def tag_secrets(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [tagger.find(texts[chunk_slice]) for chunk_slice in get_chunk_slices(texts)]
        )

    text = coalesce(text_column(), lit(""))
    mask = lit(PLACEHOLDER)
    rule_spans = [
        matches_to_spans(find_rule_matches(text, rule), rank, rule.kind, mask)
        for rank, rule in enumerate(SECRET_PATTERNS)
    ]
    spans = add_uncovered(
        concat(*rule_spans),
        matches_to_spans(tag_secrets(text), len(SECRET_PATTERNS), TAGGED, mask),
    )
    if spans_column is None:
        return docs.withColumn(
            "text",
            let(spans, lambda secret_spans: replace_spans(text_column(), secret_spans)),
        )
    return docs.withColumn(spans_column, spans).withColumn(
        "text", replace_spans(text_column(), col(spans_column))
    )
