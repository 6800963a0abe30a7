apps AS (
  SELECT lower(trim(developer)) AS name, genre, 'archive' AS place FROM archive_listings WHERE trim(developer) != ''
  UNION ALL
  SELECT lower(trim(developer)), genre, 'snapshot' FROM store_listings WHERE trim(developer) != ''
)
SELECT genre, count(DISTINCT name) FILTER (place = 'archive') AS archive_developers,
       count(DISTINCT name) FILTER (place = 'snapshot') AS snapshot_developers,
       count(DISTINCT name) FILTER (place = 'archive' AND name NOT IN (SELECT name FROM apps WHERE place = 'snapshot')) AS lost_developers,
       count(DISTINCT name) FILTER (place = 'snapshot' AND name NOT IN (SELECT name FROM apps WHERE place = 'archive')) AS new_developers
FROM apps WHERE genre IS NOT NULL GROUP BY genre
