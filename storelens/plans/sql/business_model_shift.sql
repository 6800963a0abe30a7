a AS (
  SELECT snapshot, 100.0 * avg(CAST(free AS DOUBLE)) AS free, 100.0 * avg(CAST(NOT free AS DOUBLE)) AS paid,
         100.0 * avg(CAST(contains_ads AS DOUBLE)) AS ads, 100.0 * avg(CAST(offers_iap AS DOUBLE)) AS iap,
         100.0 * avg(CASE WHEN contains_ads IS NOT NULL AND offers_iap IS NOT NULL
                          THEN CAST(contains_ads AND offers_iap AS DOUBLE) END) AS hybrid,
         avg(score) AS avg_score
  FROM catalog GROUP BY snapshot
),
long AS (UNPIVOT a ON free, paid, ads, iap, hybrid, avg_score INTO NAME metric VALUE value),
sc AS (
  SELECT max(CASE WHEN snapshot = 'archive' THEN avg_score END) AS o,
         max(CASE WHEN snapshot = 'snapshot' THEN avg_score END) AS n FROM a
)
SELECT snapshot, metric, value,
       CASE WHEN metric <> 'avg_score' THEN NULL WHEN n > o THEN 'up' WHEN n < o THEN 'down'
            WHEN n = o THEN 'flat' END AS direction
FROM long, sc
