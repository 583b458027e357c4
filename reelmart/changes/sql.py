"""Reference DuckDB SQL that applies the edit log as a full rebuild. Tests compare the jobs' output against it."""

from reelmart.schemas import FILM_ATTRIBUTES

_FILM_COLUMNS = ", ".join(["id", *FILM_ATTRIBUTES])

LATEST_EDITS = """
SELECT * FROM movie_updates QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
"""

EDITED_MOVIES = f"""
SELECT {_FILM_COLUMNS}, changed_at AS updated_at FROM ({LATEST_EDITS}) WHERE NOT is_deleted
UNION ALL
SELECT {_FILM_COLUMNS}, NULL FROM movies ANTI JOIN movie_updates USING (id)
"""


def _staging_sql(source_sql: str) -> str:
    return f"SELECT * FROM ({source_sql}) QUALIFY count(*) OVER (PARTITION BY id) = 1 AND date IS NOT NULL"


EDITED_MOVIES_BY_YEAR = f"""
SELECT date, count(*) AS cnt_movies, avg(minute) AS avg_length_min FROM ({_staging_sql(EDITED_MOVIES)}) GROUP BY date
"""

MOVIE_HISTORY = """
WITH edits AS (
    SELECT * FROM movie_updates QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
), turns AS (
    SELECT * FROM edits WINDOW film AS (PARTITION BY id ORDER BY changed_at)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER film OR name IS DISTINCT FROM lag(name) OVER film
         OR date IS DISTINCT FROM lag(date) OVER film OR minute IS DISTINCT FROM lag(minute) OVER film
)
SELECT id, (count(*) FILTER (NOT is_deleted) OVER film)::INT AS version_no, name, date, minute,
       changed_at AS valid_from, lead(changed_at) OVER film AS valid_to
FROM turns WINDOW film AS (PARTITION BY id ORDER BY changed_at)
QUALIFY NOT is_deleted
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in FILM_ATTRIBUTES
)
CATALOGUE_CHANGES = f"""
SELECT id, CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       if(change_type = 'changed', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns
FROM ({_staging_sql("FROM movies")}) o FULL JOIN ({_staging_sql(EDITED_MOVIES)}) n USING (id)
WHERE id IS NOT NULL AND changed_columns IS DISTINCT FROM ''
"""

MONTHLY_TABLE_SIZES = """
WITH edits AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month FROM movie_updates
), months AS (
    SELECT DISTINCT month AS batch_month FROM edits
), latest AS (
    SELECT batch_month, id, date, is_deleted FROM months JOIN edits ON month <= batch_month
    QUALIFY row_number() OVER (PARTITION BY batch_month, id ORDER BY changed_at DESC, update_id DESC) = 1
), film_state AS (
    SELECT batch_month, id, date FROM latest WHERE NOT is_deleted
), films AS (
    FROM film_state
    UNION ALL
    FROM (SELECT batch_month, id, date FROM months, movies) ANTI JOIN latest USING (batch_month, id)
), stored AS (
    SELECT batch_month, 'film_state' AS table_name, (date IS NOT NULL)::BIGINT AS n FROM film_state
    UNION ALL
    SELECT batch_month, 'films', (date IS NOT NULL)::BIGINT FROM films
    UNION ALL
    SELECT batch_month, 'yearly_mart', count(*)
    FROM (FROM films QUALIFY count(*) OVER (PARTITION BY batch_month, id) = 1 AND date IS NOT NULL)
    GROUP BY batch_month, date
)
SELECT batch_month, table_name, count(n) AS n_rows, coalesce(sum(n), 0)::BIGINT AS n_dated_films
FROM (SELECT batch_month, unnest(['film_state', 'films', 'yearly_mart']) AS table_name FROM months)
LEFT JOIN stored USING (batch_month, table_name)
GROUP BY ALL
"""
