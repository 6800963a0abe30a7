c AS (SELECT min_installs, count(*) AS n FROM archive_catalog WHERE min_installs IS NOT NULL GROUP BY 1)
SELECT min_installs, n, 100.0 * n / sum(n) OVER () AS pct,
       row_number() OVER (ORDER BY n DESC, min_installs) = 1 AS is_commonest,
       100.0 * sum(CASE WHEN min_installs >= 1000000 THEN n ELSE 0 END) OVER () / sum(n) OVER () AS pct_1m_plus
FROM c
