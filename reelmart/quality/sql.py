"""What the checks and audits report, in DuckDB SQL over the stored tables. Tests compare the jobs with it."""

from collections.abc import Iterable

from pyspark.sql.types import StringType

from reelmart.models.sql import (
    CLEAN_FILMS,
    DISTINCT_THEMES,
    MOVIES_BY_YEAR_THEME,
    THEME_SINGLES,
)
from reelmart.schemas import CHILD_TABLES, LABEL_COLUMNS, MANIFEST


def union(selects: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({select})" for select in selects)


def folded(text: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({text})), ' +', ' ', 'g'), ' ')"


TABLE_ROW_COUNTS = union(
    f"SELECT '{t.name}' AS table_name, count(*) AS n_rows FROM {t.name}"
    for t in MANIFEST
)

TABLE_DESCRIPTIONS = union(f"""
    SELECT '{t.name}' AS table_name, '{c.name}' AS column_name, count(*) AS n_rows,
           count(*) - count({c.name}) AS n_nulls,
           {f"coalesce(sum(length({c.name})), 0)" if c.dataType == StringType() else "NULL"}::BIGINT AS n_chars
    FROM {t.name}
    """ for t in MANIFEST for c in t.schema)

_NULL_IDS = union(
    f"SELECT '{table}', 'not_null', 'id', 'error', count(*) FROM {table} WHERE id IS NULL"
    for table in [
        *[t.name for t in MANIFEST],
        "stg_movies",
        "stg_themes",
        "stg_theme_singles",
    ]
)
_DUPLICATE_IDS = union(
    f"""
    SELECT '{table}', 'unique', 'id', '{severity}', count(*)
    FROM (SELECT id FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    """
    for table, severity in [
        ("movies", "warn"),
        ("stg_movies", "error"),
        ("stg_theme_singles", "error"),
    ]
)
CHECK_REPORT = f"""
WITH stg_movies AS ({CLEAN_FILMS}), stg_themes AS ({DISTINCT_THEMES}), stg_theme_singles AS ({THEME_SINGLES}),
mart AS ({MOVIES_BY_YEAR_THEME}),
results(table_name, check_name, column_names, severity, failures) AS (
    {_NULL_IDS} UNION ALL {_DUPLICATE_IDS}
    UNION ALL SELECT 'movies_by_year_theme', 'not_null', 'date', 'error', count(*) FROM mart WHERE date IS NULL
    UNION ALL SELECT 'movies_by_year_theme', 'unique_combination', 'date,theme', 'error', count(*)
              FROM (SELECT date, theme FROM mart GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM results
"""

NULL_ID_ROWS = union(
    f"SELECT '{t.name}' AS table_name, {t.columns[1]} AS detail FROM {t.name} WHERE id IS NULL"
    for t in MANIFEST
)

CHILD_TABLE_REPEATS = union(f"""
    SELECT '{t.name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_kept,
           count(*) FILTER (n > 1) AS n_repeated, coalesce(max(n), 0) AS max_copies
    FROM (SELECT *, count(*) AS n FROM {t.name} GROUP BY ALL)
    """ for t in CHILD_TABLES)

REUSED_FILM_IDS = """
SELECT id, count(*) AS n_records, count(DISTINCT (name, date, tagline, description, minute, rating)) AS n_versions,
       count(date) AS n_dated
FROM movies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

REPEATED_RELEASE_KEYS = """
SELECT id, country, date, type, count(*) AS n_records, count(DISTINCT nullif(rating, '')) AS n_ratings
FROM releases GROUP BY ALL HAVING count(*) > 1
"""

FOREIGN_KEY_REPORT = union(f"""
    SELECT '{t.name}' AS table_name, count(*) AS n_rows, count(*) FILTER (c.id IS NULL) AS n_null_id,
           count(c.id) FILTER (n IS NULL) AS n_orphan, count(*) FILTER (n > 1) AS n_ambiguous,
           count(*) FILTER (n = 1 AND year IS NULL) AS n_undated, count(year) FILTER (n = 1) AS n_linked
    FROM {t.name} c LEFT JOIN (SELECT id, count(*) AS n, max(date) AS year FROM movies GROUP BY id) m ON c.id = m.id
    """ for t in CHILD_TABLES)

MART_RECONCILIATION = """
SELECT date, count(*) AS n_raw, count(*) FILTER (n > 1) AS n_reused, count(date) FILTER (n = 1) AS n_yearly,
       count(*) FILTER (n = 1 AND date <= 2024) AS n_themed,
       avg(minute) FILTER (n = 1 AND date IS NOT NULL) AS avg_yearly,
       avg(minute) FILTER (n = 1 AND date <= 2024) AS avg_themed
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM movies)
GROUP BY date
"""

COLUMN_PROFILE = union(f"""
    SELECT '{t.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count(v) AS n_nulls, count(*) FILTER (v::VARCHAR = '') AS n_empty,
           count(DISTINCT v) AS n_distinct, coalesce(max(n), 0) AS top_count
    FROM (SELECT {column} AS v, count({column}) OVER (PARTITION BY {column}) AS n FROM {t.name})
    """ for t in MANIFEST for column in t.columns)

HOT_FILM_IDS = union(f"""
    SELECT '{t.name}' AS table_name, id, count(*) AS est_rows, (SELECT count(id) FROM {t.name}) AS n_rows
    FROM {t.name} WHERE id IS NOT NULL GROUP BY id HAVING count(*) * 500 >= (SELECT count(id) FROM {t.name})
    """ for t in MANIFEST)

UNMAPPED_THEMES = f"""
SELECT theme, count(*) AS n_rows, count(DISTINCT id) AS n_films,
       (SELECT min(theme_group) FROM theme_groups g WHERE {folded("g.theme")} = {folded("t.theme")}) AS suggested_group
FROM themes t ANTI JOIN theme_groups USING (theme)
GROUP BY theme
"""

DUPLICATE_FILM_CANDIDATES = f"""
SELECT id, name, date, min(id) OVER same AS keep_id, count(*) OVER same AS set_size
FROM ({CLEAN_FILMS})
WHERE id IS NOT NULL AND {folded("name")} <> ''
WINDOW same AS (PARTITION BY {folded("name")}, date)
QUALIFY set_size > 1
"""

NAME_SPELLING_VARIANTS = f"""
SELECT name, first(name) OVER same AS usual_name, n_rows, first(n_rows) OVER same AS n_usual_rows
FROM (SELECT name, count(*) AS n_rows FROM (SELECT name FROM actors UNION ALL SELECT name FROM crew) GROUP BY name)
WHERE {folded("name")} <> ''
WINDOW same AS (PARTITION BY {folded("name")} ORDER BY n_rows DESC, name)
QUALIFY name <> usual_name
"""

LABEL_SPELLING_VARIANTS = union(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, label, first(label) OVER same AS usual_label,
           n_rows, first(n_rows) OVER same AS n_usual_rows
    FROM (SELECT {column} AS label, count(*) AS n_rows FROM {table} GROUP BY label)
    WHERE {folded("label")} <> ''
    WINDOW same AS (PARTITION BY {folded("label")} ORDER BY n_rows DESC, label)
    QUALIFY label <> usual_label
    """ for table, columns in LABEL_COLUMNS.items() for column in columns)

LOOKUP_ADDITIONS = f"""
WITH mapped AS (
    SELECT DISTINCT id, theme, theme_group
    FROM themes JOIN ({CLEAN_FILMS}) USING (id) LEFT JOIN theme_groups USING (theme) WHERE theme <> ''
), winners AS (
    SELECT u.theme, g.theme_group AS suggested_group, count(DISTINCT id) AS n_supporting
    FROM mapped u JOIN mapped g USING (id) WHERE g.theme_group IS NOT NULL GROUP BY u.theme, g.theme_group
    QUALIFY row_number() OVER (PARTITION BY u.theme ORDER BY n_supporting DESC, suggested_group) = 1
)
SELECT * FROM (SELECT theme, count(*) AS n_films FROM mapped WHERE theme_group IS NULL GROUP BY theme)
LEFT JOIN winners USING (theme)
"""

RUNTIME_OUTLIERS = f"""
SELECT *, if(minute < q1, 'short', 'long') AS side
FROM (
    SELECT id, date, minute, quantile_cont(minute, 0.25) OVER (PARTITION BY date) AS q1,
           quantile_cont(minute, 0.75) OVER (PARTITION BY date) AS q3
    FROM ({CLEAN_FILMS})
)
WHERE minute < q1 - 3 * (q3 - q1) OR minute > q3 + 3 * (q3 - q1)
"""

SUGGESTED_RELEASE_YEARS = """
SELECT id, name, year(min(r.date))::INT AS suggested_year, min(r.date) AS first_release, count(*) AS n_releases
FROM (SELECT * FROM movies QUALIFY count(*) OVER (PARTITION BY id) = 1 AND date IS NULL) JOIN releases r USING (id)
WHERE r.date IS NOT NULL
GROUP BY id, name
"""

_HAS_VALUE_CONDITIONS = {
    "tagline": "tagline <> ''",
    "description": "description <> ''",
    "minute": "minute IS NOT NULL",
    "rating": "NOT isnan(rating)",
}
_REMAPPED_ROWS = union(
    f"SELECT root FROM (SELECT DISTINCT root, c.* EXCLUDE (id) FROM {t.name} c JOIN roots USING (id))"
    for t in CHILD_TABLES
)

MERGED_FILMS = f"""
WITH RECURSIVE films AS (
    SELECT *, {folded("name")} AS title FROM ({CLEAN_FILMS}) WHERE id IS NOT NULL
), credits AS (
    SELECT DISTINCT id, date, title, a.name FROM films JOIN actors a USING (id) WHERE title <> '' AND a.name <> ''
), reached (id, other) AS (
    SELECT id, id FROM films
    UNION
    SELECT r.id, b.id FROM reached r JOIN credits a ON a.id = r.other JOIN credits b USING (date, title, name)
), roots AS (
    SELECT id, min(other) AS root FROM reached GROUP BY id
)
SELECT
    root AS id, list(f.id ORDER BY f.id) AS merged_ids, first(name ORDER BY f.id) AS name, min(date) AS date,
    {", ".join(f"first({name} ORDER BY f.id) FILTER ({known}) AS {name}" for name, known in _HAS_VALUE_CONDITIONS.items())},
    coalesce(min(n), 0) AS n_child_rows
FROM films f JOIN roots USING (id)
LEFT JOIN (SELECT root, count(*) AS n FROM ({_REMAPPED_ROWS}) GROUP BY root) USING (root)
GROUP BY root
"""
