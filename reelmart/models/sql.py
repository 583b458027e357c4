"""DuckDB reference queries for the staging models and marts. Tests run them on the source tables to check the jobs."""

CLEAN_FILMS = "SELECT * FROM movies QUALIFY count(*) OVER (PARTITION BY id) = 1 AND date IS NOT NULL"

CREDITS = f"""
SELECT DISTINCT a.id, a.name, f.date FROM actors a JOIN ({CLEAN_FILMS}) f ON a.id = f.id WHERE a.name <> ''
"""

DISTINCT_THEMES = "SELECT id, theme FROM themes GROUP BY ALL"

FILM_THEME_GROUPS = f"""
SELECT id, coalesce(theme_group, 'Other') AS theme_group, count(*) AS n_themes
FROM ({DISTINCT_THEMES}) LEFT JOIN theme_groups USING (theme)
GROUP BY ALL
"""

THEME_SINGLES = f"""
SELECT id, first(theme_group ORDER BY md5(concat_ws(':', '42', id, theme_group)), theme_group) AS theme
FROM ({FILM_THEME_GROUPS})
GROUP BY id
"""

THEMED_FILMS = f"""
SELECT id, name, date, minute, theme FROM ({CLEAN_FILMS}) LEFT JOIN ({THEME_SINGLES}) USING (id) WHERE date <= 2024
"""

MOVIES_BY_YEAR = f"""
SELECT date, count(*) AS cnt_movies, avg(minute) AS avg_length_min FROM ({CLEAN_FILMS}) GROUP BY date ORDER BY date
"""

MOVIES_BY_YEAR_THEME = f"""
SELECT date, theme, count(*) AS cnt_movies, sum(minute)::BIGINT AS total_length_min,
       count(minute) AS cnt_movies_w_length
FROM ({THEMED_FILMS})
GROUP BY ALL
"""

FILM_GENRES = "SELECT DISTINCT id, genre FROM genres WHERE genre <> ''"

MOVIES_BY_YEAR_GENRE = f"""
SELECT date, genre, count(*) AS cnt_movies, sum(minute)::BIGINT AS total_length_min,
       count(minute) AS cnt_movies_w_length, avg(rating) FILTER (NOT isnan(rating)) AS avg_rating
FROM ({CLEAN_FILMS}) LEFT JOIN ({FILM_GENRES}) USING (id)
WHERE date <= 2024
GROUP BY ALL
"""

REJECTED_MOVIES = """
SELECT *, CASE WHEN id_count = 1 THEN 'no_year' WHEN date IS NULL THEN 'both' ELSE 'reused_id' END AS reason
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS id_count FROM movies)
WHERE id_count > 1 OR date IS NULL
"""
