"""The year-and-theme mart, updated incrementally as films and themes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from reelmart.changes.tables import IncrementalMart
from reelmart.functions.randomness import DEFAULT_SEED, random_key
from reelmart.models.marts import DEFAULT_MAX_YEAR
from reelmart.models.staging import DEFAULT_GROUP
from reelmart.operators.rows import union_all
from reelmart.sinks.incremental import DELETED_COLUMN, KeyedTable, LiveView
from reelmart.sinks.warehouse import Warehouse
from reelmart.streaming.feeds import create_foreach_batch_writer, skip_merged_batches


class YearThemeMart:
    """Maintain the mart from two streams, so that after every batch it matches a full rebuild from all rows so far.

    Instead of a stream-stream join, one aggregation over their union keeps a few values per id: the film row count,
    year, length and selected theme group. A changed film is retracted from its old (year, theme) group and added to
    its new one, or only retracted if its id turns out to be duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        theme_groups: DataFrame,
        max_year: int = DEFAULT_MAX_YEAR,
        seed: int = DEFAULT_SEED,
    ):
        self.folder = folder
        self._theme_groups = theme_groups
        self._seed = seed
        self._films = KeyedTable(
            spark,
            f"{folder}/films",
            "id bigint, date int, minute bigint, theme string",
            ["id"],
        )
        total_length_expr = (
            "if(cnt_movies_w_length > 0, total_length_min, NULL) AS total_length_min"
        )
        columns = [
            "date",
            "theme",
            "cnt_movies",
            total_length_expr,
            "cnt_movies_w_length",
        ]
        view = LiveView(Warehouse(spark, folder), "movies_by_year_theme", columns)
        self._mart = IncrementalMart(
            view, self._films, ["date", "theme"], col("date") <= max_year
        )

    def writers(self, movies: DataFrame, themes: DataFrame) -> list[DataStreamWriter]:
        theme_candidates = (
            themes.filter(col("id").isNotNull())
            .join(self._theme_groups, "theme", "left")
            .select("id", coalesce("theme_group", lit(DEFAULT_GROUP)).alias("theme"))
            .select(
                "id",
                struct(
                    random_key(["id", "theme"], self._seed).alias("key"), "theme"
                ).alias("draw"),
            )
        )
        film_rows = movies.select("id", "date", "minute", lit(1).alias("is_film"))
        films = (
            union_all([film_rows, theme_candidates])
            .groupBy("id")
            .agg(
                count("is_film").alias("n_rows"),
                F.min("date").alias("date"),
                F.min("minute").alias("minute"),
                F.min("draw")["theme"].alias("theme"),
            )
            .filter(col("n_rows") > 0)
            .withColumn(DELETED_COLUMN, col("n_rows") > 1)
        )
        return [
            create_foreach_batch_writer(films, f"{self.folder}/checkpoint", self._merge)
        ]

    def read(self) -> DataFrame:
        return self._mart.read()

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        with self._mart.following():
            skip_merged_batches(self._films, self._films.merge)(changes, batch_id)
