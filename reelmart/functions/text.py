"""Expressions for the catalogue's string columns, where missing values are null or empty and formatting varies."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, reflect, regexp_replace, trim, when


def is_present(col_name: str) -> Column:
    """Return whether a string column is neither null nor empty. Whitespace-only values count as present."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def empty_to_null(col_name: str) -> Column:
    """Replace empty strings with null so that aggregates skip them."""
    return when(col(col_name) != "", col(col_name))


def normalize_text(col_name: str) -> Column:
    """Normalize a string column: apply Unicode NFC, lowercase, collapse repeated spaces and trim."""
    text = col(col_name)
    # Spark has no normalization function, but it ships ICU for its collations. The call is slow, so skip it for
    # text below U+0300, which includes accented Latin letters and is already in NFC.
    composed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    normalized = when(text.rlike(r"[^\x00-\x{2FF}]"), composed).otherwise(text)
    return trim(regexp_replace(lower(normalized), " {2,}", " "))
