ind AS (
  SELECT * FROM major_word WHERE snapshot = 'snapshot' AND genre IS NOT NULL AND NOT is_major
),
gstats AS (
  SELECT genre, count(*) AS app_count, quantile_cont(min_installs, 0.5) AS median_installs,
         sum(min_installs) AS total, avg(score) AS avg_score FROM ind GROUP BY genre
),
devt AS (SELECT genre, developer_id, sum(min_installs) AS dt FROM ind GROUP BY genre, developer_id),
top3 AS (
  SELECT genre, sum(dt) AS t3 FROM (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY dt DESC) AS rn FROM devt WHERE dt IS NOT NULL)
  WHERE rn <= 3 GROUP BY genre
),
gg AS (
  SELECT s.genre, s.app_count, s.median_installs, s.avg_score,
         coalesce(CAST(t.t3 AS DOUBLE) / nullif(s.total, 0), 0.0) AS dev_cr3,
         log10(s.app_count) AS lc, log10(greatest(s.median_installs, 1)) AS ld
  FROM gstats s LEFT JOIN top3 t USING (genre) WHERE s.app_count >= 20
),
bb AS (
  SELECT min(lc) AS lc0, max(lc) AS lc1, min(ld) AS ld0, max(ld) AS ld1, min(dev_cr3) AS c0,
         max(dev_cr3) AS c1, min(avg_score) AS a0, max(avg_score) AS a1 FROM gg
),
dscored AS (
  SELECT gg.genre, gg.app_count, gg.median_installs, gg.dev_cr3, gg.avg_score,
         100 * (0.35 * (1 - CASE WHEN lc1 = lc0 THEN 0 ELSE (lc - lc0) / (lc1 - lc0) END)
              + 0.30 * CASE WHEN ld IS NULL THEN NULL WHEN ld1 = ld0 THEN 0 ELSE (ld - ld0) / (ld1 - ld0) END
              + 0.20 * (1 - CASE WHEN c1 = c0 THEN 0 ELSE (dev_cr3 - c0) / (c1 - c0) END)
              + 0.15 * (1 - CASE WHEN avg_score IS NULL THEN NULL WHEN a1 = a0 THEN 0 ELSE (avg_score - a0) / (a1 - a0) END))
           AS score
  FROM gg, bb
),
dag AS (SELECT *, CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, genre) AS INTEGER) AS rank FROM dscored),
x AS (SELECT 1)
SELECT * FROM dag
