"""Film features as distinct (id, kind, value) rows, the input format shared by the models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, xxhash64

from reelmart.operators.rows import union_with_source_label


def to_distinct_features(**labels: DataFrame) -> DataFrame:
    """Union (id, value) tables into distinct feature rows, using each keyword name as the `kind`."""
    return union_labels(**labels).distinct()


def union_labels(**labels: DataFrame) -> DataFrame:
    """Union (id, value) tables like `to_distinct_features`, but without deduplicating."""
    typed = {
        kind: df.toDF("id", "value").select("id", col("value").cast("string"))
        for kind, df in labels.items()
    }
    return union_with_source_label(typed, "kind")


def hash_label_set(labels: DataFrame) -> DataFrame:
    """Compute an order-independent hash of each film's label set without collecting the set."""
    value_columns = [name for name in labels.columns if name != "id"]
    return (
        labels.distinct()
        .groupBy("id")
        .agg(bit_xor(xxhash64(*value_columns)).alias("value"))
    )
