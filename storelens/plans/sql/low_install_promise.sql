SELECT app_id, title, genre, min_installs, score, ratings, score * log10(ratings + 1) AS promise
FROM snapshot_catalog WHERE min_installs < 100000 AND score >= 4.2 AND ratings >= 50
