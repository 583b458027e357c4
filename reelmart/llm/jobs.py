"""Corpus jobs that read from a directory containing `documents.parquet`, `pages.parquet` and `benchmark.parquet`.

Each job returns a report covering every input row. To get the cleaned texts, call the operators directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length, sha2, size

from reelmart.llm.decontamination import contamination_report
from reelmart.llm.expressions import extract_words
from reelmart.llm.html_text import extract_main_text
from reelmart.llm.licenses import license_report
from reelmart.llm.mixing import cycling_weights, mix_sources
from reelmart.llm.near_duplicates import near_duplicate_classes
from reelmart.llm.personal_data import PII_RULES, sanitise
from reelmart.llm.quality import evaluate_quality
from reelmart.llm.secrets import SECRET_PATTERNS, mask_secrets
from reelmart.llm.spans import span_summary
from reelmart.llm.suffix_dedup import remove_repeats_by_suffix_array
from reelmart.llm.window_dedup import remove_repeated_windows
from reelmart.sources.tables import table_path

SOURCE_WEIGHTS = cycling_weights([1, 2, 3])


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages of 50 or more words that occur in an earlier document."""
    return _summarize_remaining_text(
        remove_repeats_by_suffix_array(read_table(spark, data_dir))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and markup."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence declared in each document, if any."""
    return license_report(read_table(spark, data_dir))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain PII or terms that could reveal it."""
    summary_cols = span_summary(col("spans"), [rule.kind for rule in PII_RULES])
    return sanitise(read_table(spark, data_dir)).select("doc_id", *summary_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    usage_df = mix_sources(read_table(spark, data_dir), SOURCE_WEIGHTS).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality filter for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word windows that occur in an earlier document."""
    return _summarize_remaining_text(
        remove_repeated_windows(read_table(spark, data_dir))
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain passwords, keys or tokens."""
    summary_cols = span_summary(col("spans"), [rule.kind for rule in SECRET_PATTERNS])
    return mask_secrets(read_table(spark, data_dir)).select("doc_id", *summary_cols)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return near_duplicate_classes(read_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items."""
    return contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def _summarize_remaining_text(deduplicated_df: DataFrame) -> DataFrame:
    return deduplicated_df.withColumn("text", extract_words(col("text"))).select(
        "doc_id",
        (size("text") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "text"), 256).alias("kept_sha256"),
    )
