a AS (SELECT * FROM archive_catalog WHERE developer_id IS NOT NULL),
s AS (SELECT a.*, count(*) OVER (PARTITION BY developer_id) AS size FROM a),
c AS (SELECT *, CASE WHEN size = 1 THEN '1' WHEN size <= 5 THEN '2-5' WHEN size <= 20 THEN '6-20' ELSE '20+' END AS size_class FROM s),
long AS (
  SELECT size_class, 'score' AS measure, score AS x FROM c WHERE score > 0
  UNION ALL SELECT size_class, 'log_installs', log10(min_installs + 1) FROM c WHERE min_installs IS NOT NULL
)
SELECT size_class, measure, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3
FROM long GROUP BY ALL
