scoped AS (
  SELECT *, 'all' AS scope FROM major_word WHERE developer_id IS NOT NULL
  UNION ALL
  SELECT *, 'independent' FROM major_word
  WHERE developer_id IS NOT NULL AND NOT is_major AND (snapshot <> 'archive' OR developer IS NOT NULL)
),
dev AS (
  SELECT snapshot, scope, developer_id, min(developer) AS developer, count(*) AS app_count,
         CAST(CASE WHEN snapshot = 'snapshot' THEN coalesce(sum(min_installs), 0) ELSE sum(min_installs) END AS BIGINT)
           AS total_installs,
         avg(score) AS avg_score
  FROM scoped GROUP BY snapshot, scope, developer_id
),
v AS (SELECT snapshot, scope, CAST(total_installs AS DOUBLE) AS x FROM dev WHERE total_installs IS NOT NULL),
run AS (
  SELECT snapshot, scope, row_number() OVER (PARTITION BY snapshot, scope ORDER BY x) - 1 AS i,
         sum(x) OVER (PARTITION BY snapshot, scope ORDER BY x ROWS UNBOUNDED PRECEDING) AS c,
         count(*) OVER (PARTITION BY snapshot, scope) AS n, sum(x) OVER (PARTITION BY snapshot, scope) AS t
  FROM v
),
pts AS (
  SELECT DISTINCT snapshot, scope, n, t FROM run WHERE n >= 2 AND t > 0
),
samples AS (SELECT p.*, unnest(range(0, 2000)) AS j FROM pts p),
idx AS (SELECT *, CAST(floor(j * (n - 1) / 1999) AS BIGINT) AS i FROM samples)
SELECT s.snapshot, s.scope, CAST(s.j AS INTEGER) AS j, s.i, s.i / (s.n - 1) AS x, r.c / s.t AS y
FROM idx s JOIN run r ON r.snapshot = s.snapshot AND r.scope = s.scope AND r.i = s.i
