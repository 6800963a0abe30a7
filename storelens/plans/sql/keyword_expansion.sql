countries AS (SELECT unnest(['us', 'in', 'br', 'id', 'mx', 'gb', 'de', 'jp', 'kr', 'ph']) AS country),
global_terms AS (
  SELECT c.country, t.term AS keyword, 1 AS part, t.position AS p1, 0 AS p2, t.term_id AS t1, 0 AS t2
  FROM search_terms t, countries c WHERE t.kind = 'global' AND t.country IS NULL
),
loc AS (
  SELECT t.country, t.term AS keyword, 2 AS part, t.position AS p1, 0 AS p2, t.term_id AS t1, 0 AS t2
  FROM search_terms t WHERE t.kind = 'local' AND t.country IN (SELECT country FROM countries)
),
cores AS (
  SELECT c.country, t.term AS core, t.position AS p1, t.term_id AS t1
  FROM search_terms t, countries c WHERE t.kind = 'core' AND t.country IS NULL
  UNION ALL
  SELECT t.country, t.term, t.position, t.term_id
  FROM search_terms t WHERE t.kind = 'core' AND t.country IN (SELECT country FROM countries)
),
own AS (
  SELECT country, term AS modifier, position AS p2, term_id AS t2
  FROM search_terms WHERE kind = 'modifier' AND country IS NOT NULL
),
mods AS (
  SELECT * FROM own
  UNION ALL
  SELECT c.country, t.term, t.position, t.term_id FROM search_terms t, countries c
  WHERE t.kind = 'modifier' AND t.country IS NULL AND c.country NOT IN (SELECT country FROM own)
),
combos AS (
  SELECT c.country, c.core || ' ' || m.modifier AS keyword, 3 AS part, c.p1, m.p2, c.t1, m.t2
  FROM cores c JOIN mods m USING (country)
),
allk AS (SELECT * FROM global_terms UNION ALL SELECT * FROM loc UNION ALL SELECT * FROM combos),
firsts AS (
  SELECT * FROM allk
  QUALIFY row_number() OVER (PARTITION BY country, keyword ORDER BY part, p1, p2, t1, t2) = 1
)
SELECT country, keyword,
       CAST(row_number() OVER (PARTITION BY country ORDER BY part, p1, p2, t1, t2) AS INTEGER) AS position
FROM firsts
