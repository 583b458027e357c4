"""Post-load table profiling: row counts, missing values, cardinality and skew."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, when
from pyspark.sql.types import FractionalType, StringType, StructField

from reelmart.functions.sql_text import identifier, literal
from reelmart.operators.keys import count_by_key
from reelmart.operators.rows import (
    drop_nulls,
    create_literal_df,
    union_all,
    union_with_source_label,
)

Tables = Mapping[str, DataFrame]

# An id is a hot key if it accounts for at least one in this many rows.
HOT_ID_ONE_IN = 500


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def row_counts(tables: Tables, output_column: str = "n_rows") -> DataFrame:
    """Return the row count per `table_name`."""
    count_sql = f"count(*) AS {identifier(output_column)}"
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", count_sql)
        for name, df in tables.items()
    )


def unpivot_column_metrics(
    tables: Tables, build_metrics_sql: Callable[[StructField], str]
) -> DataFrame:
    """Unpivot columns into rows of `table_name`, `column_name` and the expressions from `build_metrics_sql`.

    Aggregate expressions produce one row per column; other expressions produce one row per cell.
    """

    def unpivot(name: str, df: DataFrame) -> DataFrame:
        structs_sql = ", ".join(
            f"struct({literal(field.name)} AS column_name, {build_metrics_sql(field)})"
            for field in df.schema
        )
        return df.selectExpr(f"array({structs_sql}) AS rows").selectExpr(
            f"{literal(name)} AS table_name", "inline(rows)"
        )

    return union_all(unpivot(name, df) for name, df in tables.items())


def describe_tables(tables: Tables) -> DataFrame:
    """Return `n_rows`, `n_nulls` and, for string columns, total `n_chars` per table and column.

    These are control totals: they take one scan and no shuffle of rows, and change if a load loses or alters text.
    """

    def build_totals_sql(field: StructField) -> str:
        column = identifier(field.name)
        n_chars_sql = (
            f"coalesce(sum(length({column})), 0)"
            if isinstance(field.dataType, StringType)
            else "bigint(NULL)"
        )
        return f"count(*) AS n_rows, count(*) - count({column}) AS n_nulls, {n_chars_sql} AS n_chars"

    return unpivot_column_metrics(tables, build_totals_sql)


def profile_columns(tables: Tables) -> DataFrame:
    """Return each column's row, null, empty string and exact distinct counts, and the frequency of its top value.

    All cells go through a single count by value; map-side aggregation keeps frequent values from skewing it.
    """

    def build_string_cast_sql(field: StructField) -> str:
        # Adding zero normalizes -0.0 to 0.0; they would otherwise differ as strings.
        add_zero_sql = " + 0" if isinstance(field.dataType, FractionalType) else ""
        return f"string({identifier(field.name)}{add_zero_sql}) AS value"

    unpivoted_df = unpivot_column_metrics(tables, build_string_cast_sql)
    group_keys = ["table_name", "column_name"]
    zero_counts = create_literal_df(
        unpivoted_df.sparkSession,
        [
            (name, column_name, 0)
            for name, df in tables.items()
            for column_name in df.columns
        ],
        "table_name string, column_name string, n bigint",
    )
    value = col("value")
    return (
        union_all(
            [count_by_key(unpivoted_df, [*group_keys, "value"], "n"), zero_counts]
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_rows"),
            sum_where(value.isNull(), "n").alias("n_nulls"),
            sum_where(value == "", "n").alias("n_empty"),
            count(value).alias("n_distinct"),
            F.max(when(value.isNotNull(), col("n")).otherwise(0)).alias("top_count"),
        )
    )


def find_hot_ids(tables: Tables, one_in: int = HOT_ID_ONE_IN) -> DataFrame:
    """Return ids whose count (`est_rows`) is at least 1/`one_in` of a table's rows with a non-null id (`n_rows`).

    Counts are exact. Rows are mostly sorted by id, so map-side aggregation shuffles about one small row per film.
    """
    ids = union_with_source_label(
        {name: drop_nulls(df.select("id"), ["id"]) for name, df in tables.items()}
    )
    counts = count_by_key(ids, ["table_name", "id"], "est_rows")
    table_totals = counts.groupBy("table_name").agg(F.sum("est_rows").alias("n_rows"))
    counts_with_totals = counts.join(broadcast(table_totals), "table_name")
    return counts_with_totals.filter(col("est_rows") * one_in >= col("n_rows"))
