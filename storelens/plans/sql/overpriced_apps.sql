SELECT app_id, title, developer, genre, price, min_installs, score FROM archive_catalog
WHERE free = false AND price > 20 AND min_installs < 1000
