"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmart.operators.rows import create_literal_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = [
    "variant",
    "size",
    "node",
    "label",
    "spans",
    "KEPT",
    "start",
    "position",
    "n_removed",
    "x",
    "a.b",
]

_FUNCTION_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "an ble en er ha in ly nd on or re sh st th ti wh".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: object, n_words: int) -> str:
    """Generate sentences mixing pseudo-words with English function words, a few sentences per line."""
    rng = Random(str(seed))
    parts = []
    is_sentence_start = True
    for _ in range(n_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudo_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 7, 3])[0]
        parts.append((word.title() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def generate_unique_words(prefix: str, n_words: int, start: int = 0) -> str:
    """Generate distinct numbered words so that overlaps can be counted by hand."""
    return " ".join(f"{prefix}{number}" for number in range(start, start + n_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) rows."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_literal_df(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENTS,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CLASHING_NAMES])
