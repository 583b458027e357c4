"""Reference DuckDB SQL for the reports, run over the stored tables. Written for readability, not for scale."""

from reelmart.models.sql import (
    CLEAN_FILMS,
    CREDITS,
    FILM_GENRES,
    FILM_THEME_GROUPS,
    THEMED_FILMS,
)

_DECADE = "(floor(date / 10) * 10)::INT"

THEME_ROLLUP = f"""
SELECT ['decade_theme', 'decade', 'theme', 'total'][grouping(decade, theme) + 1] AS level, decade, theme,
       count(*) AS cnt_movies, avg(minute) AS avg_length_min
FROM (SELECT *, {_DECADE} AS decade FROM ({THEMED_FILMS}))
GROUP BY CUBE (decade, theme)
HAVING count(*) > 0
"""

THEME_SHARE_BY_YEAR = f"""
WITH shares AS (
    SELECT date, theme, count(*) AS cnt_movies, count(*) / sum(count(*)) OVER (PARTITION BY date) AS share,
           rank() OVER (PARTITION BY date ORDER BY count(*) DESC)::INT AS theme_rank
    FROM ({THEMED_FILMS}) WHERE theme IS NOT NULL GROUP BY date, theme
)
SELECT s.*, p.share AS previous_share FROM shares s LEFT JOIN shares p ON p.theme = s.theme AND p.date = s.date - 1
"""

WEIGHTED_YEAR_THEME = f"""
SELECT date, theme_group AS theme, count(*) AS n_films, sum(weight) AS weighted_movies,
       sum(weight * minute) / sum(weight) FILTER (minute IS NOT NULL) AS avg_length_min
FROM (
    SELECT *, 1 / count(*) OVER (PARTITION BY id) AS weight
    FROM ({CLEAN_FILMS}) LEFT JOIN ({FILM_THEME_GROUPS}) USING (id) WHERE date <= 2024
)
GROUP BY ALL
"""

YEARLY_TREND = f"""
WITH films AS ({CLEAN_FILMS})
SELECT y.date, count(*) FILTER (f.date = y.date) AS cnt_movies,
       cnt_movies - count(*) FILTER (f.date = y.date - 1) AS yearly_change, count(*) AS cumulative_movies,
       avg(minute) FILTER (f.date >= y.date - 4) AS avg_length_5y
FROM (SELECT DISTINCT date FROM films) y JOIN films f ON f.date <= y.date
GROUP BY y.date
"""

COUNTRY_LANGUAGE_CUBE = f"""
SELECT country, language, decade, count(DISTINCT id) AS cnt_movies
FROM (SELECT id, {_DECADE} AS decade FROM ({CLEAN_FILMS})) JOIN countries USING (id) JOIN languages USING (id)
WHERE country <> '' AND language <> ''
GROUP BY CUBE (country, language, decade)
HAVING count(*) > 0
"""


def _sorted_values_sql(table: str, column: str, condition: str = "true") -> str:
    subquery = f"SELECT list_sort(list(DISTINCT c.{column})) FROM {table} c"
    return f"coalesce(({subquery} WHERE c.id = f.id AND c.{column} <> '' AND {condition}), [])"


FILM_PROFILE = f"""
SELECT id, name, date,
       {_sorted_values_sql("genres", "genre")} AS genres,
       {_sorted_values_sql("countries", "country")} AS countries,
       {_sorted_values_sql("studios", "studio")} AS studios,
       {_sorted_values_sql("crew", "name", "role = 'Director'")} AS directors,
       (SELECT min(nullif(language, '')) FROM languages c WHERE c.id = f.id AND type = 'Primary') AS primary_language,
       (SELECT count(DISTINCT nullif(c.name, '')) FROM actors c WHERE c.id = f.id) AS n_actors,
       (SELECT count(DISTINCT nullif(theme, '')) FROM themes c WHERE c.id = f.id) AS n_themes,
       (SELECT min(c.date) FROM releases c WHERE c.id = f.id) AS first_release
FROM ({CLEAN_FILMS}) f
"""

COMPLETENESS_BY_YEAR = f"""
SELECT date, count(*) AS cnt_movies, count(*) FILTER (described) AS n_description, count(minute) AS n_length,
       count(*) FILTER (acted) AS n_cast, count(*) FILTER (directed) AS n_director,
       count(*) FILTER (themed) AS n_theme, count(*) FILTER (released) AS n_release,
       count(minute) FILTER (described AND acted AND directed AND themed AND released) AS n_complete
FROM (
    SELECT date, minute, description <> '' AS described,
           id IN (SELECT id FROM actors WHERE name <> '') AS acted,
           id IN (SELECT id FROM crew WHERE name <> '' AND role = 'Director') AS directed,
           id IN (SELECT id FROM themes WHERE theme <> '') AS themed,
           id IN (SELECT id FROM releases WHERE date IS NOT NULL) AS released
    FROM ({CLEAN_FILMS})
)
GROUP BY date
"""

TOP_RATED_BY_GENRE_DECADE = f"""
SELECT genre, {_DECADE} AS decade,
       row_number() OVER (PARTITION BY genre, decade ORDER BY rating DESC, id)::INT AS place, id, name, rating
FROM ({CLEAN_FILMS}) JOIN ({FILM_GENRES}) USING (id)
WHERE NOT isnan(rating)
QUALIFY place <= 10
"""

STUDIO_SCORECARD = f"""
SELECT studio, count(*) AS n_films, min(date) AS first_year, max(date) AS last_year, median(minute) AS median_minute,
       avg(rating) FILTER (NOT isnan(rating)) AS avg_rating,
       first(id ORDER BY rating DESC, id) FILTER (NOT isnan(rating)) AS best_film_id
FROM ({CLEAN_FILMS}) JOIN (SELECT DISTINCT * FROM studios WHERE studio <> '') USING (id)
GROUP BY studio
"""

ACTOR_CAREERS = f"""
WITH years AS (
    SELECT name, date, count(*) AS n, date - row_number() OVER (PARTITION BY name ORDER BY date) AS run
    FROM ({CREDITS}) GROUP BY name, date
), runs AS (
    SELECT name, sum(n) AS n, min(date) AS begins, max(date) AS ends, count(*) AS n_years,
           min(date) - lag(max(date)) OVER (PARTITION BY name ORDER BY run) - 1 AS pause
    FROM years GROUP BY name, run
)
SELECT name, sum(n)::BIGINT AS n_films, min(begins) AS first_year, max(ends) AS last_year,
       sum(n_years)::INT AS n_active_years, max(n_years)::INT AS longest_run, coalesce(max(pause), 0) AS longest_break
FROM runs GROUP BY name
"""

COSTAR_PAIRS = f"""
WITH credits AS ({CREDITS})
SELECT a.name AS name_a, b.name AS name_b, count(*) AS n_films, min(a.date) AS first_year, max(a.date) AS last_year
FROM credits a JOIN credits b ON a.id = b.id AND a.name < b.name
GROUP BY ALL HAVING count(*) >= 3
"""

DIRECTOR_ACTOR_PARTNERSHIPS = f"""
WITH directed AS (
    SELECT id, d.name AS director, rating, count(*) OVER (PARTITION BY d.name) AS n_directed
    FROM (SELECT DISTINCT id, name FROM crew WHERE role = 'Director' AND name <> '') d JOIN ({CLEAN_FILMS}) USING (id)
)
SELECT director, name AS actor, count(*) AS n_films, count(*) / max(n_directed) AS director_share,
       avg(rating) FILTER (NOT isnan(rating)) AS avg_rating
FROM directed JOIN ({CREDITS}) USING (id)
WHERE director <> name
GROUP BY director, name HAVING count(*) >= 3
"""

PEOPLE_DIMENSION = """
WITH people AS (
    SELECT name, count(DISTINCT id) FILTER (acted) AS n_acted, count(DISTINCT id) FILTER (NOT acted) AS n_crewed
    FROM (SELECT id, name, true AS acted FROM actors UNION ALL SELECT id, name, false FROM crew)
    WHERE id IS NOT NULL AND name <> '' GROUP BY name
), roles AS (
    SELECT name, role AS main_role FROM crew WHERE id IS NOT NULL AND role <> '' GROUP BY name, role
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(DISTINCT id) DESC, role) = 1
)
SELECT row_number() OVER (ORDER BY name) AS person_key, * FROM people LEFT JOIN roles USING (name)
"""

COUNTRY_COPRODUCTIONS = f"""
WITH made AS (
    SELECT id, country, count(*) OVER (PARTITION BY country) AS total
    FROM (SELECT DISTINCT * FROM countries WHERE country <> '') JOIN ({CLEAN_FILMS}) USING (id)
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_films,
       count(*) / (max(a.total) + max(b.total) - count(*)) AS overlap
FROM made a JOIN made b ON a.id = b.id AND a.country < b.country
GROUP BY ALL
"""

THEME_ASSOCIATION_RULES = f"""
WITH RECURSIVE tagged AS (
    SELECT DISTINCT id, theme FROM themes JOIN ({CLEAN_FILMS}) USING (id) WHERE theme <> ''
), total AS (
    SELECT count(DISTINCT id) AS n FROM tagged
), holders(id, items) AS (
    SELECT id, [theme] FROM tagged
    UNION ALL
    SELECT id, list_append(items, theme) FROM holders JOIN tagged USING (id) WHERE theme > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, theme) >= (SELECT greatest(3, n / 500) FROM total)
), sets AS (
    SELECT items, count(*) AS n_films FROM holders GROUP BY items
), rules AS (
    SELECT list_filter(items, lambda item: item <> consequent) AS antecedent, consequent, n_films
    FROM (SELECT items, unnest(items) AS consequent, n_films FROM sets WHERE len(items) > 1)
)
SELECT r.*, r.n_films / a.n_films AS confidence, confidence / (c.n_films / (SELECT n FROM total)) AS lift
FROM rules r JOIN sets a ON a.items = antecedent JOIN sets c ON c.items = [consequent]
WHERE confidence >= 0.25
"""

FIRST_RELEASE_PER_FILM = f"""
SELECT f.id, f.date AS film_year, r.date AS release_date, country, type, (year(r.date) - f.date)::INT AS year_gap
FROM ({CLEAN_FILMS}) f LEFT JOIN releases r ON f.id = r.id AND r.date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY r.date, country NULLS LAST, type NULLS LAST) = 1
"""

THEATRICAL_TO_DIGITAL_WINDOW = f"""
WITH openings AS (
    SELECT id, country, min(date) AS opening FROM releases SEMI JOIN ({CLEAN_FILMS}) USING (id)
    WHERE type = 'Theatrical' AND country <> '' AND date IS NOT NULL GROUP BY ALL
), waits AS (
    SELECT *, (
        SELECT min(r.date) FROM releases r
        WHERE r.id = o.id AND r.country = o.country AND r.type = 'Digital' AND r.date >= o.opening
    ) - opening AS wait
    FROM openings o
)
SELECT country, year(opening)::INT AS opening_year, count(*) AS n_openings, count(wait) AS n_digital,
       median(wait) AS median_days
FROM waits GROUP BY ALL
"""

RELEASE_CALENDAR = """
WITH dated AS (
    SELECT DISTINCT id, country, date, type, date_trunc('month', date)::DATE AS month_start
    FROM releases WHERE date IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM dated
)
SELECT month_start, count(*) FILTER (type = 'Theatrical') AS n_theatrical,
       count(*) FILTER (type = 'Festival') AS n_festival, count(*) FILTER (type = 'Limited') AS n_limited,
       count(*) FILTER (type = 'Television') AS n_television, count(*) FILTER (type = 'Digital') AS n_digital,
       count(*) FILTER (type = 'Disc') AS n_disc,
       count(date) - n_theatrical - n_festival - n_limited - n_television - n_digital - n_disc AS n_other
FROM months LEFT JOIN dated USING (month_start) GROUP BY month_start
"""

AGE_RATING_AS_OF = """
WITH placed AS (SELECT * FROM releases WHERE id IS NOT NULL AND country <> '' AND date IS NOT NULL)
SELECT d.*, r.rating AS age_rating, r.date AS rated_on
FROM (SELECT DISTINCT id, country, date FROM placed) d
ASOF LEFT JOIN (SELECT id, country, date, max(rating) AS rating FROM placed WHERE rating <> '' GROUP BY ALL) r
    ON d.id = r.id AND d.country = r.country AND d.date >= r.date
"""

RELEASE_WAVES = f"""
WITH dated AS (
    SELECT id, date, country, date - lag(date) OVER (PARTITION BY id ORDER BY date) AS pause
    FROM releases SEMI JOIN ({CLEAN_FILMS}) USING (id) WHERE date IS NOT NULL
)
SELECT id, wave_no, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_days,
       count(DISTINCT nullif(country, '')) AS n_countries
FROM (SELECT *, (1 + count(*) FILTER (pause > 90) OVER (PARTITION BY id ORDER BY date))::INT AS wave_no FROM dated)
GROUP BY ALL
"""

RELEASE_COMPETITION = """
WITH openings AS (
    SELECT DISTINCT id, country, date FROM releases
    WHERE type = 'Theatrical' AND id IS NOT NULL AND country <> '' AND date IS NOT NULL
)
SELECT o.id, o.country, o.date, count(*) FILTER (r.id <> o.id) AS n_rivals,
       count(*) FILTER (r.id <> o.id AND r.date = o.date) AS n_same_day
FROM (SELECT *, date + unnest(range(-7, 8))::INT AS near FROM openings) o
JOIN openings r ON r.country = o.country AND r.date = o.near
GROUP BY ALL
"""
