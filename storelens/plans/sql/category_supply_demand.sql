per AS (
  SELECT snapshot, genre, CAST(count(*) AS DOUBLE) AS app_count, CAST(sum(min_installs) AS DOUBLE) AS total_installs,
         avg(score) AS avg_score
  FROM catalog WHERE genre IS NOT NULL GROUP BY ALL
),
long AS (
  SELECT snapshot, 'app_count' AS measure, genre, app_count AS value, avg_score FROM per
  UNION ALL SELECT snapshot, 'total_installs', genre, total_installs, avg_score FROM per
)
SELECT snapshot, measure, genre, value,
       CAST(row_number() OVER (PARTITION BY snapshot, measure ORDER BY value DESC NULLS LAST, genre) AS INTEGER) AS rank,
       avg_score
FROM long QUALIFY rank <= 20
