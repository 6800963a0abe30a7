scoped AS (
  SELECT * FROM major_word
  WHERE snapshot = 'archive' AND genre IS NOT NULL AND NOT is_major AND developer IS NOT NULL
),
ranked AS (
  SELECT genre, min_installs, row_number() OVER (PARTITION BY genre ORDER BY min_installs DESC) AS rn
  FROM scoped WHERE min_installs IS NOT NULL
),
stats AS (
  SELECT genre, count(*) AS app_count, quantile_cont(min_installs, 0.5) AS median_installs,
         sum(min_installs) AS total FROM scoped GROUP BY genre
)
SELECT s.genre, s.app_count, s.median_installs,
       round_even(100.0 * coalesce(CAST((SELECT sum(min_installs) FROM ranked r WHERE r.genre = s.genre AND rn <= 3) AS DOUBLE)
                               / nullif(s.total, 0), 0.0), 1) AS cr3_pct
FROM stats s WHERE s.app_count >= 3000
