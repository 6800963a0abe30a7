b AS (
  SELECT * FROM major_substring
  WHERE snapshot = 'snapshot' AND NOT is_major AND genre IS NOT NULL AND score IS NOT NULL
    AND min_installs IS NOT NULL AND title IS NOT NULL AND score > 0 AND min_installs > 0
),
l AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY genre ORDER BY min_installs DESC, ratings DESC NULLS LAST, app_id) = 1)
SELECT genre, app_id, title, min_installs, score, reviews, score < 4.0 AS weak FROM l WHERE min_installs >= 10000
