"""Jobs that apply the `movie_updates` log to the films in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from reelmart.changes.edits import change_report, film_history, monthly_batches
from reelmart.changes.tables import FilmTable, YearlyMart
from reelmart.operators.rows import create_literal_df
from reelmart.runtime.parallel import run_concurrently
from reelmart.sinks.warehouse import LIVE, MAIN, Warehouse
from reelmart.sources.tables import load


def _apply_change_log(
    spark: SparkSession, data_dir: str, target: FilmTable | YearlyMart
) -> DataFrame:
    target.start_from(load(spark, data_dir, "movies"))
    for batch in monthly_batches(load(spark, data_dir, "movie_updates")).values():
        target.apply(batch)
    return target.read()


def upsert_movie_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the edit log into `live.films` in monthly batches, applying inserts, updates and deletes."""
    return _apply_change_log(
        spark, data_dir, FilmTable(Warehouse(spark, output_dir), "films")
    )


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep `live.yearly_mart` current month by month, writing only the years that each batch changes."""
    return _apply_change_log(spark, data_dir, YearlyMart(Warehouse(spark, output_dir)))


def catalog_changing_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply monthly batches to edited films, all films and the yearly mart, counting each via the catalog per batch."""
    warehouse = Warehouse(spark, output_dir)
    movies = load(spark, data_dir, "movies")
    batches = monthly_batches(load(spark, data_dir, "movie_updates"))
    tables = {
        "film_state": (
            FilmTable(warehouse, "film_state"),
            movies.filter(lit(False)),
            count("date"),
        ),
        "films": (FilmTable(warehouse, "films"), movies, count("date")),
        "yearly_mart": (
            YearlyMart(warehouse),
            movies,
            coalesce(F.sum("cnt_movies"), lit(0)),
        ),
    }

    def apply_batches_and_count(name: str) -> list[tuple]:
        (table, initial_snapshot, n_dated_films), counts = tables[name], []
        table.start_from(initial_snapshot)
        for month, edits in batches.items():
            table.apply(edits)
            counts.append(
                (
                    month,
                    name,
                    *warehouse.read_table(name, LIVE)
                    .agg(count("*"), n_dated_films)
                    .first(),
                )
            )
        return counts

    rows = sorted(
        row
        for counts in run_concurrently(spark, apply_batches_and_count, tables)
        for row in counts
    )
    return create_literal_df(
        spark,
        rows,
        "batch_month date, table_name string, n_rows bigint, n_dated_films bigint",
    )


def movie_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `main.movie_history`, the SCD Type 2 history of each edited film's title, year and length."""
    history = film_history(load(spark, data_dir, "movie_updates"))
    return Warehouse(spark, output_dir).materialize_table(
        history, "movie_history", MAIN
    )


def catalogue_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged films that the edit log adds, removes or changes."""
    return change_report(
        load(spark, data_dir, "movies"), load(spark, data_dir, "movie_updates")
    )
