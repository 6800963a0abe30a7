measured AS (
  SELECT app_id, country, scrape_date AS day, arg_max(ratings, (scraped_at, id)) AS ratings
  FROM country_stats WHERE ratings IS NOT NULL GROUP BY ALL
),
spans AS (
  SELECT *, lag(day) OVER w AS since, (ratings - lag(ratings) OVER w) / (day - lag(day) OVER w) AS daily_gain
  FROM measured WINDOW w AS (PARTITION BY app_id, country ORDER BY day)
),
marked AS (
  SELECT *, EXISTS (
    SELECT 1 FROM sightings AS s
    WHERE s.source = 'chart_page' AND s.app_id = spans.app_id AND s.country = spans.country
      AND CAST(s.discovered_at AS DATE) > since AND CAST(s.discovered_at AS DATE) <= day) AS charted
  FROM spans WHERE since IS NOT NULL
),
apps AS (
  SELECT app_id, country, avg(daily_gain) FILTER (charted) - avg(daily_gain) FILTER (NOT charted) AS uplift
  FROM marked GROUP BY ALL
)
SELECT country, count(*) AS apps, median(uplift) AS median_uplift, avg(CAST(uplift > 0 AS INT)) AS faster_share
FROM apps WHERE uplift IS NOT NULL GROUP BY country
