"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, secret masking, mixing.

Each stage takes the session, the previous stage's output and the input table directory. All stages except the last
preserve their input columns. See the operators' docstrings for how nulls and duplicate rows are handled. The first
stage drops null and empty texts, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.jobs import SOURCE_WEIGHTS, read_table
from reelmart.llm.mixing import mix_sources
from reelmart.llm.near_duplicates import drop_near_duplicates
from reelmart.llm.quality import drop_low_quality
from reelmart.llm.secrets import mask_secrets
from reelmart.runtime.scratch import materialize, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars`. No documents are dropped."""
    return mask_secrets(docs, spans_column=None).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Adds `epoch` and `position` (the read order)."""
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as retain:
        docs = read_table(spark, sf_dir)
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return retain(final_stage(spark, docs, sf_dir))
