SELECT app_id, title, developer, genre, min_installs, score, ratings FROM archive_catalog
WHERE min_installs >= 1000000 AND score > 0 AND score < 3.5
