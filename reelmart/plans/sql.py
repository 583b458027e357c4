"""DuckDB reference queries over the stored tables, used by tests to verify the end-to-end job reports."""

from reelmart.models.sql import (
    CLEAN_FILMS,
    DISTINCT_THEMES,
    MOVIES_BY_YEAR,
    MOVIES_BY_YEAR_THEME,
    THEME_SINGLES,
)
from reelmart.quality.sql import union
from reelmart.schemas import MANIFEST

LAKE_COLUMNS = union(f"""
    SELECT '{t.name}_parquet' AS table_name, name AS column_name, (cid + 1)::INT AS position,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type,
           (SELECT count(*) FROM {t.name}) AS n_rows
    FROM pragma_table_info('{t.name}')
    """ for t in MANIFEST)

CHECKED_PUBLICATION = union(f"""
    SELECT '{t.name}' AS table_name, count(*) AS n_rows, count(*) - count(id) AS n_null_ids,
           CASE WHEN n_null_ids > 0 THEN 'held'
                WHEN table_name = 'movies' AND count(DISTINCT id) < count(id) THEN 'published_with_warning'
                ELSE 'published' END AS status,
           if(n_null_ids > 0, 0, n_rows) AS n_published
    FROM {t.name}
    """ for t in MANIFEST)

_MOVIES_VALID = "NOT EXISTS (FROM movies WHERE id IS NULL)"
_THEMES_VALID = "NOT EXISTS (FROM themes WHERE id IS NULL)"
BUILT_MODELS = union(
    f"""
    SELECT '{model}' AS model, '{layer}' AS layer, '{kind}' AS kind, if({inputs_valid}, 'built', 'skipped') AS status,
           if({inputs_valid}, count(*), NULL) AS n_rows
    FROM ({query})
    """
    for model, layer, kind, inputs_valid, query in [
        ("theme_groups", "staged", "table", "true", "FROM theme_groups"),
        ("stg_movies", "staged", "view", _MOVIES_VALID, CLEAN_FILMS),
        ("stg_themes", "staged", "view", _THEMES_VALID, DISTINCT_THEMES),
        ("stg_theme_singles", "staged", "view", _THEMES_VALID, THEME_SINGLES),
        ("movies_by_year", "main", "table", _MOVIES_VALID, MOVIES_BY_YEAR),
        (
            "movies_by_year_theme",
            "main",
            "table",
            f"{_MOVIES_VALID} AND {_THEMES_VALID}",
            MOVIES_BY_YEAR_THEME,
        ),
    ]
)
