"""Batch DuckDB reference queries. Tests compare them with each streaming job's output once all input is processed."""

from reelmart.changes.sql import LATEST_EDITS
from reelmart.models.sql import CLEAN_FILMS

DISTINCT_CREDITS = "SELECT DISTINCT id, name FROM actors WHERE id IS NOT NULL"

RELEASE_VERDICT_COUNTS = f"""
SELECT country,
       CASE WHEN r.id IS NULL THEN 'null_id'
            WHEN m.id IS NULL THEN 'unknown_film'
            WHEN f.id IS NULL THEN 'dropped_film'
            WHEN r.date IS NULL THEN 'no_date'
            WHEN year(r.date) < f.date THEN 'too_early'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows
FROM releases r LEFT JOIN (SELECT DISTINCT id FROM movies) m ON r.id = m.id LEFT JOIN ({CLEAN_FILMS}) f ON r.id = f.id
GROUP BY ALL
"""

LATEST_FILM_STATE = f"""
SELECT id, name, date, tagline, description, minute, rating, update_id, changed_at
FROM ({LATEST_EDITS}) WHERE NOT is_deleted
"""

UPDATE_ACTIVITY = """
SELECT make_timestamp(epoch_us(changed_at))::DATE AS edit_day, count(*) AS n_edits, count(DISTINCT id) AS n_films,
       count(*) FILTER (is_deleted) AS n_deletes,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM movie_updates)
GROUP BY ALL
"""

EDIT_SESSIONS = """
WITH edits AS (
    SELECT *, changed_at >= lag(changed_at) OVER (PARTITION BY id ORDER BY changed_at) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM movie_updates)
)
SELECT id, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS n_edits,
       count(*) FILTER (is_deleted) AS n_deletes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY changed_at) AS burst FROM edits)
GROUP BY id, burst
"""
