e AS (
  SELECT genre, count(*) AS app_count, avg(min_installs) AS mean_installs
  FROM archive_catalog WHERE genre IS NOT NULL GROUP BY genre
),
m AS (SELECT quantile_cont(app_count, 0.5) AS mc, quantile_cont(mean_installs, 0.5) AS md FROM e),
q AS (
  SELECT e.*, CASE WHEN app_count < mc AND mean_installs >= md THEN 'Opportunity'
                   WHEN app_count >= mc AND mean_installs >= md THEN 'Saturated'
                   WHEN app_count < mc AND mean_installs < md THEN 'Niche'
                   WHEN app_count >= mc AND mean_installs < md THEN 'Crowded & Weak' END AS quadrant
  FROM e, m
)
SELECT genre, app_count, mean_installs, quadrant,
       CASE WHEN quadrant = 'Opportunity' THEN CAST(row_number() OVER (
         PARTITION BY quadrant ORDER BY mean_installs DESC, genre) AS INTEGER) END AS opportunity_rank
FROM q
