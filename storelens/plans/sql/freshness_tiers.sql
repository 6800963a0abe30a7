r AS (SELECT * FROM snapshot_catalog WHERE updated_at IS NOT NULL),
d AS (
  SELECT r.*, CAST(floor((epoch_us((SELECT max(updated_at) FROM r)) - epoch_us(updated_at)) / 86400000000.0) AS BIGINT) AS days,
         app_id IN (SELECT app_id FROM sightings) AS discovered
  FROM r
),
t AS (
  SELECT *, CASE WHEN days <= 90 THEN '<=90' WHEN days <= 180 THEN '91-180' WHEN days <= 365 THEN '181-365'
                 WHEN days <= 730 THEN '366-730' ELSE '>730' END AS tier FROM d
),
tiers AS (SELECT * FROM (VALUES ('<=90', 1), ('91-180', 2), ('181-365', 3), ('366-730', 4), ('>730', 5)) v(tier, tier_order)),
a AS (
  SELECT tier, count(*) AS n, avg(score) AS avg_score, avg(ratings) AS avg_ratings,
         quantile_cont(min_installs, 0.5) AS median_installs, count(*) FILTER (WHERE discovered) AS disc
  FROM t GROUP BY tier
)
SELECT tiers.tier, CAST(tiers.tier_order AS INTEGER) AS tier_order, coalesce(a.n, 0) AS n, a.avg_score, a.avg_ratings,
       a.median_installs, CASE WHEN coalesce(a.n, 0) > 0 THEN 100.0 * a.disc / a.n END AS pct_discovered
FROM tiers LEFT JOIN a USING (tier)
