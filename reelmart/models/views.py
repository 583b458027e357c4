"""The staging models as Spark SQL, because catalog views can only be defined by SQL text.

They compile to the same aggregates as the DataFrame versions in `staging`, and a test keeps the two in sync.
"""

from reelmart.functions.randomness import DEFAULT_SEED
from reelmart.models.staging import DEFAULT_GROUP
from reelmart.schemas import FILM_ATTRIBUTES


def stg_movies_view(movies_table: str) -> str:
    """Build the query that selects films with a release year and a unique id."""
    attributes = ", ".join(
        f"any_value(`{name}`) AS `{name}`" for name in FILM_ATTRIBUTES
    )
    return f"""
        SELECT *
        FROM (SELECT id, {attributes} FROM {movies_table} GROUP BY id HAVING count(*) = 1)
        WHERE `date` IS NOT NULL
    """


def stg_themes_view(themes_table: str) -> str:
    """Build the query that deduplicates the themes table."""
    return f"SELECT DISTINCT id, theme FROM {themes_table}"


def stg_theme_singles_view(
    themes_table: str, theme_groups_table: str, seed: int = DEFAULT_SEED
) -> str:
    """Build the query that samples one theme group per film. The seed is embedded, so reads are deterministic."""
    return f"""
        SELECT id, min_by(label, struct(md5(concat_ws(':', '{seed:d}', CAST(id AS STRING), label)), label)) AS theme
        FROM (
            SELECT id, coalesce(theme_group, '{DEFAULT_GROUP}') AS label
            FROM {themes_table} LEFT JOIN {theme_groups_table} USING (theme)
        )
        GROUP BY id
    """
