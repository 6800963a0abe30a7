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
x AS (SELECT log10(app_count) AS v FROM dev WHERE snapshot = 'archive' AND scope = 'all'),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50.0 AS w FROM x),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / w) AS BIGINT) + 1, 50) END AS bin FROM x, b),
grid AS (SELECT b.*, unnest(range(1, 51)) AS bin FROM b)
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS bin_lo, lo + bin * w AS bin_hi,
       (SELECT count(*) FROM binned y WHERE y.bin = g.bin) AS n
FROM grid g
