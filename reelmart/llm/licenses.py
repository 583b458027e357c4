"""Detect licence statements in documents using logistic regression over the word n-grams of each paragraph.

Model size depends on the configurable number of training examples, not on corpus size. The model is embedded in the
query plan as a literal hash table, so the scan is a single projection with no join, shuffle or Python on executors.
"""

import operator
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelmart.llm.corpus import DOC_KEY_COLUMNS, select_keyed_texts, sample_lines
from reelmart.llm.expressions import constant, let, ngrams, extract_terms
from reelmart.llm.fitting import fit_calibrated_logistic
from reelmart.llm.license_notices import (
    NO_LICENSE,
    UNKNOWN,
    generate_labelled_paragraphs,
    templates,
)
from reelmart.llm.stop_words import STOP_WORDS

# A line break ends a paragraph, unless the next line starts in lower case and continues a wrapped sentence.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?![ \t#*/;]*+\p{Ll}))"
_NOTICE_PREFILTER = re.compile(
    r"licen[cs]|lizenz|copyright|rights|droits|rechte|derechos|domain|permi|\bcc|gpl",
    re.I,
)

_HELD_OUT_ONE_IN = 5
_BACKGROUND_CHARS = 300


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated multinomial logistic regression over hashed word unigrams and bigrams.

    `weights` maps each vocabulary n-gram to its per-label weights. `templates` holds the in-vocabulary n-grams of each
    label's templates.
    """

    labels: list[str]
    weights: dict[int, list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]

    @classmethod
    def train(
        cls, spark: SparkSession, examples: Sequence[tuple[str, str]]
    ) -> "LicenseModel":
        """Fit a model to (label, paragraph) examples, holding out every fifth for calibration by temperature scaling.

        The vocabulary contains the n-grams found in more than one training example, excluding stop-word unigrams.
        """
        labels = sorted({label for label, _ in examples})
        if NO_LICENSE not in labels:
            raise ValueError(f"some examples must be labelled {NO_LICENSE!r}")
        example_grams = _collect_ngrams(spark, (text for _, text in examples))
        is_held_out = np.arange(len(examples)) % _HELD_OUT_ONE_IN == 0
        doc_freqs = Counter(chain.from_iterable(compress(example_grams, ~is_held_out)))
        frequent_grams = {
            gram for gram, n_examples in doc_freqs.items() if n_examples > 1
        }
        vocab = {
            gram: i
            for i, gram in enumerate(
                sorted(frequent_grams.difference(*_collect_ngrams(spark, STOP_WORDS)))
            )
        }

        features = [
            [vocab[gram] for gram in grams if gram in vocab] for grams in example_grams
        ]
        targets = [labels.index(label) for label, _ in examples]
        weights, intercepts = fit_calibrated_logistic(
            features, targets, is_held_out, len(vocab)
        )

        families, template_texts = zip(*templates())
        template_grams = [
            sorted(vocab.keys() & grams)
            for grams in _collect_ngrams(spark, template_texts)
        ]
        label_templates = [
            [
                grams
                for family, grams in zip(families, template_grams)
                if grams and family == label
            ]
            for label in labels
        ]
        return cls(
            labels,
            dict(zip(vocab, weights.round(3).tolist())),
            intercepts.tolist(),
            label_templates,
        )

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, per_family: int = 120, max_background: int = 1_000
    ) -> "LicenseModel":
        """Train on `per_family` synthetic notices per family, with up to `max_background` corpus lines as negatives."""
        lines = sample_lines(docs, max_background, _BACKGROUND_CHARS)
        background = [line for line in lines if not _NOTICE_PREFILTER.search(line)]
        return cls.train(
            docs.sparkSession, generate_labelled_paragraphs(per_family, background)
        )

    def statements(
        self, text: Column, min_probability: float = 0.6, min_similarity: float = 0.7
    ) -> Column:
        """Return an array of licence statements with `paragraph` (0-based), `family`, `probability` and `similarity`.

        Every paragraph is scored, and counts as a statement if the probability of no licence is below 0.5. It is
        assigned the most probable family if that probability is at least `min_probability` and the paragraph contains
        at least a `min_similarity` fraction of the n-grams in one of the family's templates. Otherwise, or if the model
        predicts an unrecognised licence, the family is "unknown". Ties are broken by label order.
        """
        weight_table = _WeightTable(self.weights)
        no_license_idx = self.labels.index(NO_LICENSE)

        def build_statement(index: Column, grams: Column, probs: Column) -> Column:
            license_probs = transform(
                probs, lambda prob, i: when(i != no_license_idx, prob)
            )
            probability = array_max(license_probs)
            label_idx = array_position(license_probs, probability) - 1
            family_templates = constant(self.templates, "array<array<array<long>>>")[
                label_idx
            ]
            overlaps = transform(
                family_templates,
                lambda template: size(array_intersect(template, grams))
                / size(template),
            )

            def apply_thresholds(similarity: Column) -> Column:
                is_confident = (probability >= min_probability) & (
                    similarity >= min_similarity
                )
                family = when(is_confident, lit(self.labels)[label_idx]).otherwise(
                    UNKNOWN
                )
                fields = {
                    "paragraph": index,
                    "family": family,
                    "probability": probability,
                    "similarity": similarity,
                }
                return struct(*[value.alias(name) for name, value in fields.items()])

            return let(coalesce(array_max(overlaps), lit(0.0)), apply_thresholds)

        def classify_paragraph(grams: Column, index: Column) -> Column:
            logits = weight_table.added_to(lit(self.intercepts), grams)
            return let(
                _softmax(logits),
                lambda probs: when(
                    probs[no_license_idx] < 0.5, build_statement(index, grams, probs)
                ),
            )

        features = transform(
            split(text, _PARAGRAPH_BREAK),
            lambda paragraph: weight_table.known(_grams(paragraph)),
        )
        return array_compact(transform(features, classify_paragraph))


def find_licenses(
    docs: DataFrame, model: LicenseModel | None = None, **thresholds: float
) -> DataFrame:
    """Return one row per statement found by `LicenseModel.statements`, training a model for `docs` if none is given.

    Null and empty texts have no statements. Null ids are preserved, duplicate rows are reported once, empty input
    returns no rows, and no other columns are read.
    """
    statements = (model or LicenseModel.for_corpus(docs)).statements(
        col("text"), **thresholds
    )
    return (
        select_keyed_texts(docs).select(*DOC_KEY_COLUMNS, inline(statements)).distinct()
    )


def license_report(
    docs: DataFrame, model: LicenseModel | None = None, **thresholds: float
) -> DataFrame:
    """Report each input row's `license` with its `probability` and `similarity`, all `families`, and `n_statements`.

    The licence is the most probable confirmed family from `LicenseModel.statements`, "unknown" if none is confirmed,
    or "none" if there are no statements, as for a null or empty text. Rows are processed independently, so ids may be
    null or duplicated. Empty input returns no rows, and no other columns are read.
    """

    def build_sort_key(statement: Column) -> Column:
        sort_fields = [
            statement[name].alias(name)
            for name in ("probability", "family", "similarity")
        ]
        return struct(statement["family"] != UNKNOWN, *sort_fields)

    def summarize(matches: Column) -> Column:
        best = array_max(transform(matches, build_sort_key))
        return struct(
            coalesce(best["family"], lit(NO_LICENSE)).alias("license"),
            F.round(best["probability"], 4).alias("probability"),
            F.round(best["similarity"], 4).alias("similarity"),
            concat_ws(",", sort_array(array_distinct(matches["family"]))).alias(
                "families"
            ),
            size(matches).cast("long").alias("n_statements"),
        )

    statements = (model or LicenseModel.for_corpus(docs)).statements(
        col("text"), **thresholds
    )
    return select_keyed_texts(docs).select(
        "doc_id", inline(array(let(statements, summarize)))
    )


class _WeightTable:
    """A hash table of n-gram weights in literal arrays. A lookup scans one bucket; a Spark map needs a full scan."""

    def __init__(self, weights: dict[int, list[float]]):
        buckets = [[] for _ in range(len(weights) + 1)]
        for gram in weights:
            buckets[gram % len(buckets)].append(gram)
        self._n_buckets = lit(len(buckets))
        self._grams = constant(buckets, "array<array<long>>")
        self._weights = constant(
            [[weights[gram] for gram in bucket] for bucket in buckets],
            "array<array<array<double>>>",
        )

    def known(self, grams: Column) -> Column:
        """Return the distinct n-grams that are in the vocabulary."""
        return array_distinct(
            F.filter(
                grams,
                lambda gram: array_contains(self._grams[self._bucket(gram)], gram),
            )
        )

    def added_to(self, initial: Column, grams: Column) -> Column:
        """Add the weight vectors of `grams` to `initial`. All n-grams must be in the vocabulary."""

        def add_weights(acc: Column, gram: Column) -> Column:
            bucket = self._bucket(gram)
            gram_weights = self._weights[bucket][
                array_position(self._grams[bucket], gram) - 1
            ]
            return zip_with(acc, gram_weights, operator.add)

        return aggregate(grams, initial, add_weights)

    def _bucket(self, gram: Column) -> Column:
        return pmod(gram, self._n_buckets)


def _grams(text: Column) -> Column:
    """Return the hashed word unigrams and bigrams of `text`."""
    return let(
        extract_terms(text),
        lambda terms: concat(ngrams(terms, 1, xxhash64), ngrams(terms, 2, xxhash64)),
    )


def _collect_ngrams(spark: SparkSession, texts: Iterable[str]) -> list[list[int]]:
    """Collect the distinct n-grams of each training text, using the same expression as scoring."""
    paragraphs_df = spark.range(1, numPartitions=1).select(
        explode(constant(list(texts), "array<string>")).alias("text")
    )
    return [
        grams
        for (grams,) in paragraphs_df.select(
            array_distinct(_grams(col("text")))
        ).collect()
    ]


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_logit: transform(values, lambda logit: exp(logit - max_logit)),
        )

    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), operator.add)
        return let(
            total, lambda denominator: transform(exp_logits, lambda x: x / denominator)
        )

    return let(let(logits, exponentiate), normalize)
