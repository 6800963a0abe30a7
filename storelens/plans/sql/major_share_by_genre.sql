per AS (
  SELECT snapshot, genre, 100.0 * avg(CAST(is_major AS DOUBLE)) AS pct_major_apps,
         coalesce(100.0 * sum(CASE WHEN is_major THEN min_installs END) / nullif(sum(min_installs), 0), 0.0)
           AS pct_major_installs
  FROM major_word WHERE genre IS NOT NULL GROUP BY ALL
)
SELECT snapshot, genre, pct_major_apps, pct_major_installs,
       CAST(row_number() OVER (PARTITION BY snapshot ORDER BY pct_major_installs DESC, genre) AS INTEGER) AS rank
FROM per QUALIFY rank <= 15
