"""Shared helpers for corpus operators: document keys, scratch storage, and joining results back to input rows."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    pmod,
    size,
    split,
    struct,
    substring,
    xxhash64,
)

from reelmart.runtime.scratch import scratch_scope
from reelmart.runtime.session import session_settings

# `variant` is a hash of the columns an operator reads. It distinguishes rows with duplicate or null ids.
DOC_KEY_COLUMNS = ["doc_id", "variant"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_column() -> Column:
    return col("text").cast("string")


def select_keyed_texts(docs: DataFrame, *label_columns: str) -> DataFrame:
    """Select `DOC_KEY_COLUMNS`, a non-null `text`, and `label_columns` cast to string."""
    key_columns = [
        expr.alias(name) for name, expr in zip(DOC_KEY_COLUMNS, _key(label_columns))
    ]
    text = coalesce(text_column(), lit("")).alias("text")
    return docs.select(
        *key_columns,
        text,
        *[col(name).cast("string").alias(name) for name in label_columns],
    )


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_outputs: Callable[[Column], Mapping[str, Column]],
    *label_columns: str,
) -> DataFrame:
    """Left-join `findings` to `docs` and add the columns returned by `build_outputs`.

    `build_outputs` receives the matching row as a struct, or null if there is none. `findings` must be materialized and
    have at most one row per key of `select_keyed_texts(docs, *label_columns)`. It may omit `variant` if ids are unique.
    """
    joined, struct_name = _join_findings(docs, findings, label_columns, "left")
    return joined.withColumns(dict(build_outputs(col(struct_name)))).drop(struct_name)


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, *label_columns: str
) -> DataFrame:
    """Anti-join `docs` against `excluded` on the key of `select_keyed_texts(docs, *label_columns)`."""
    return _join_findings(
        docs, excluded.select(*DOC_KEY_COLUMNS), label_columns, "left_anti"
    )[0]


@contextmanager
def working_space(docs: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` that deletes a step's shuffle files, often larger than the corpus, once it is materialized."""
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF), scratch_scope(
        docs.sparkSession
    ) as persist_result:
        yield persist_result


def sample_lines(docs: DataFrame, max_lines: int, max_chars: int) -> list[str]:
    """Sample up to `max_lines` lines, truncated to `max_chars`, as examples of ordinary text for a classifier.

    The sample depends only on the texts, not on row order or partitioning. Duplicate texts contribute one line.
    """
    texts = select_keyed_texts(docs)
    modulus = max(1, texts.count() // max(1, 2 * max_lines))
    lines = split("text", "\n")
    line = get(lines, pmod(F.hash("text"), size(lines)))
    sampled = texts.filter(pmod("variant", lit(modulus)) == 0).select(
        substring(line, 1, max_chars).alias("line")
    )
    selected = (
        sampled.filter(col("line").rlike(r"\S"))
        .distinct()
        .orderBy(xxhash64("line"))
        .limit(max_lines)
    )
    return [row.line for row in selected.collect()]


def _join_findings(
    docs: DataFrame, findings: DataFrame, label_columns: tuple[str, ...], how: str
) -> tuple[DataFrame, str]:
    """Join `findings` as one uniquely named struct column. Return the joined DataFrame and that column's name.

    Findings grow with the corpus, so they are never broadcast. The join key is computed up front so that `text` is not
    shuffled unless the caller selects it.
    """
    struct_name = f"found_{uuid.uuid4().hex}"
    join_keys = {
        f"{struct_name}_{field}": expr
        for field, expr in zip(DOC_KEY_COLUMNS, _key(label_columns))
        if field in findings.columns
    }
    conditions = [
        col(key).eqNullSafe(col(struct_name)[field])
        for key, field in zip(join_keys, DOC_KEY_COLUMNS)
    ]
    packed = findings.select(struct(*findings.columns).alias(struct_name)).hint("merge")
    return (
        docs.withColumns(join_keys).join(packed, conditions, how).drop(*join_keys),
        struct_name,
    )


def _key(label_columns: tuple[str, ...]) -> list[Column]:
    # xxhash64 skips nulls, so hash a null indicator alongside each label.
    hash_inputs = [
        expr
        for name in label_columns
        for expr in (col(name).cast("string"), isnull(name))
    ]
    return [
        col("doc_id").cast("long"),
        xxhash64(coalesce(text_column(), lit("")), *hash_inputs),
    ]
