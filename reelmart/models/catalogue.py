"""Access to a stored catalogue and the staging models that most jobs start from."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.randomness import DEFAULT_SEED
from reelmart.models import marts, staging
from reelmart.sources.tables import load


class Catalogue:
    """Lazily loads tables stored as `<table>.parquet` in a folder, e.g. `catalogue["actors"]`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return load(self.spark, self.folder, name)

    def films(self, *columns: str) -> DataFrame:
        """Select `id` and the given columns from the cleaned films."""
        required_columns = dict.fromkeys(["id", "date", *columns])
        return staging.stg_movies(self["movies"].select(*required_columns)).select(
            "id", *columns
        )

    def credits(self, *film_columns: str) -> DataFrame:
        """Return distinct (id, name) actor credits, joined to the given columns of the cleaned films."""
        films = self.films(*film_columns)
        return staging.join_distinct_labels(
            films, staging.drop_hot_orphans(self["actors"], films), "name"
        )

    def theme_singles(self, seed: int | None = DEFAULT_SEED) -> DataFrame:
        return staging.stg_theme_singles(self["themes"], self["theme_groups"], seed)

    def year_theme_mart(
        self, max_year: int = marts.DEFAULT_MAX_YEAR, seed: int | None = DEFAULT_SEED
    ) -> DataFrame:
        return marts.movies_by_year_theme(
            self.films("date", "minute"), self.theme_singles(seed), max_year
        )
