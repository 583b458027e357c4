"""Brute-force DuckDB reference queries for the exact corpus jobs. Tests compare job output against them."""

from reelmart.llm.expressions import TERM_PATTERN, WORD_PATTERN


def _shingles_sql(table: str, key: str) -> str:
    """Build a query for each row's distinct five-word shingles. A shorter row yields one shingle of all its `words`."""
    return f"""
    SELECT DISTINCT {key}, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {table})
    WINDOW ahead AS (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1"""


TEXT_WITHOUT_REPEATS = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), removed AS (
    SELECT doc_id, unnest(range(place, place + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '{WORD_PATTERN}') AS words
    FROM documents
), shingles AS (
    {_shingles_sql("texts", "doc_id")}
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY ALL HAVING 100 * count(*) >= 75 * (min(a.n_shingles + b.n_shingles) - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

CONTAMINATED_DOCUMENTS = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '{TERM_PATTERN}') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(lower(text), '{TERM_PATTERN}') AS words FROM benchmark
), found AS (
    SELECT doc_id, count(*) / size AS share
    FROM ({_shingles_sql("texts", "doc_id")})
    JOIN (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM ({_shingles_sql("items", "item_id")})) USING (shingle)
    GROUP BY doc_id, item_id, size HAVING share >= 0.75
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment
FROM texts LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""
