seen AS (SELECT DISTINCT app_id, country FROM sightings),
known AS (SELECT app_id, count(*) AS seen_in FROM seen GROUP BY app_id),
proven AS (
  SELECT s.app_id, s.title, s.genre, s.min_installs, s.score, seen_in
  FROM store_listings s JOIN known USING (app_id)
  WHERE s.min_installs >= 1000000 AND s.score >= 4 AND s.genre IS NOT NULL AND s.title IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM major_publishers p WHERE contains(lower(s.developer), lower(p.pattern)))
)
SELECT c.country, p.*, CAST(row_number() OVER (PARTITION BY c.country ORDER BY seen_in DESC, min_installs DESC, p.app_id) AS INTEGER) AS rank
FROM proven p, (SELECT DISTINCT country FROM sightings) c
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.app_id = p.app_id AND seen.country = c.country)
