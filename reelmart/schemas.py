"""The manifest: every table's name and schema, declared once for all layers."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, declared schema and derived file names."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def csv_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def parquet_name(self) -> str:
        return f"{self.name}.parquet"


def _make_table_spec(table_name: str, /, **columns: DataType) -> TableSpec:
    return TableSpec(
        table_name,
        StructType(
            [StructField(name, data_type) for name, data_type in columns.items()]
        ),
    )


_BIGINT = LongType()
_TEXT = StringType()

# A film's `date` is its release year, `minute` its runtime and `rating` its mean score.
_FILM_COLUMN_TYPES = {
    "name": _TEXT,
    "date": IntegerType(),
    "tagline": _TEXT,
    "description": _TEXT,
    "minute": _BIGINT,
    "rating": FloatType(),
}
FILM_ATTRIBUTES = tuple(_FILM_COLUMN_TYPES)

# In every catalogue table `id` is the film id. All columns are nullable and duplicate rows are possible.
ACTORS = _make_table_spec("actors", id=_BIGINT, name=_TEXT)
COUNTRIES = _make_table_spec("countries", id=_BIGINT, country=_TEXT)
CREW = _make_table_spec("crew", id=_BIGINT, role=_TEXT, name=_TEXT)
GENRES = _make_table_spec("genres", id=_BIGINT, genre=_TEXT)
LANGUAGES = _make_table_spec("languages", id=_BIGINT, type=_TEXT, language=_TEXT)
MOVIES = _make_table_spec("movies", id=_BIGINT, **_FILM_COLUMN_TYPES)
# A release's `date` is a calendar date and its `rating` is an age rating.
RELEASES = _make_table_spec(
    "releases", id=_BIGINT, country=_TEXT, date=DateType(), type=_TEXT, rating=_TEXT
)
STUDIOS = _make_table_spec("studios", id=_BIGINT, studio=_TEXT)
THEMES = _make_table_spec("themes", id=_BIGINT, theme=_TEXT)

MANIFEST = (
    ACTORS,
    COUNTRIES,
    CREW,
    GENRES,
    LANGUAGES,
    MOVIES,
    RELEASES,
    STUDIOS,
    THEMES,
)
CHILD_TABLES = tuple(spec for spec in MANIFEST if spec is not MOVIES)

# Categorical columns that reports group by.
LABEL_COLUMNS = {
    "countries": ("country",),
    "crew": ("role",),
    "genres": ("genre",),
    "languages": ("type", "language"),
    "releases": ("country", "type", "rating"),
    "studios": ("studio",),
    "themes": ("theme",),
}

# Manually maintained lookup table from theme to theme group, unique on `theme`.
THEME_GROUPS = _make_table_spec("theme_groups", theme=_TEXT, theme_group=_TEXT)

# Change log for `movies`: each row is the full record after the update. Rows sharing an `update_id` are duplicates.
MOVIE_UPDATES = _make_table_spec(
    "movie_updates",
    update_id=_BIGINT,
    id=_BIGINT,
    changed_at=TimestampType(),
    received_at=TimestampType(),
    is_deleted=BooleanType(),
    **_FILM_COLUMN_TYPES,
)

# Landed source files, stored as a table with one row per file.
SOURCE_FILES = _make_table_spec(
    "source_files",
    file_id=_BIGINT,
    file_name=_TEXT,
    landed_at=TimestampType(),
    content=BinaryType(),
)

TABLES = {
    spec.name: spec for spec in (*MANIFEST, THEME_GROUPS, MOVIE_UPDATES, SOURCE_FILES)
}
