SELECT app_id, title, developer, genre, score, ratings, min_installs FROM archive_catalog
WHERE score >= 4.9 AND ratings <= 50
