scored AS (SELECT * FROM major_word WHERE score IS NOT NULL AND min_installs IS NOT NULL),
a AS (
  SELECT snapshot, count(*) AS n_apps, count(*) FILTER (WHERE is_major) AS n_major,
         100.0 * count(*) FILTER (WHERE is_major) / count(*) AS pct_major_apps,
         coalesce(100.0 * sum(min_installs) FILTER (WHERE is_major) / nullif(sum(min_installs), 0), 0.0)
           AS pct_major_installs
  FROM scored GROUP BY snapshot
),
p AS (
  SELECT snapshot,
         100.0 * (sum(min_installs) - coalesce(sum(min_installs) FILTER (
           WHERE NOT is_major AND (snapshot <> 'archive' OR developer IS NOT NULL)), 0))
           / nullif(sum(min_installs), 0) AS portfolio_install_share
  FROM major_word WHERE developer_id IS NOT NULL GROUP BY snapshot
)
SELECT a.*, p.portfolio_install_share FROM a LEFT JOIN p USING (snapshot)
