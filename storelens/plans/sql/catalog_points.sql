SELECT app_id, score, log10(greatest(min_installs, 1)) AS log_installs, is_major AS major,
       CASE WHEN ratings > 0 THEN ratings END AS ratings
FROM major_word WHERE snapshot = 'snapshot' AND score IS NOT NULL AND min_installs IS NOT NULL
