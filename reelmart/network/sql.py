"""DuckDB reference queries for the network jobs expressible in SQL. Tests compare job output against them."""

from reelmart.models.sql import CREDITS

SIMILAR_FILMS_BY_CAST = f"""
WITH casts AS (SELECT id, name, count(*) OVER (PARTITION BY id) AS size FROM ({CREDITS}) QUALIFY size >= 5)
SELECT a.id AS id_a, b.id AS id_b, count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM casts a JOIN casts b ON a.name = b.name AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
"""
