base AS (
  SELECT * FROM major_substring
  WHERE snapshot = 'archive' AND NOT is_major AND genre IS NOT NULL AND score IS NOT NULL
    AND min_installs IS NOT NULL AND title IS NOT NULL AND score > 0 AND min_installs > 0
),
w AS (SELECT * FROM base WHERE min_installs >= 1000000 AND score >= 4)
SELECT genre, count(*) AS n_winners, avg(score) AS mean_score, avg(min_installs) AS mean_installs,
       CAST(sum(min_installs) AS BIGINT) AS total_installs
FROM w GROUP BY genre HAVING count(*) >= 5
