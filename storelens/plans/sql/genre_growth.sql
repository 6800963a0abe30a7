days AS (
  SELECT app_id, country, scrape_date, ratings FROM country_stats WHERE ratings IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_id, country, scrape_date ORDER BY scraped_at DESC, id DESC) = 1
),
gains AS (
  SELECT app_id, country, (arg_max(ratings, scrape_date) - arg_min(ratings, scrape_date)) / (max(scrape_date) - min(scrape_date)) AS gain
  FROM days GROUP BY app_id, country HAVING count(*) > 1
)
SELECT genre, country, count(*) AS apps, sum(gain) AS total_daily_gain, quantile_cont(gain, 0.5) AS median_daily_gain,
       count(*) FILTER (gain > 0) / count(*) AS growing_share
FROM gains JOIN store_listings USING (app_id) WHERE genre IS NOT NULL
GROUP BY genre, country
