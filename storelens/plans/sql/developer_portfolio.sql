scoped AS (
  SELECT *, 'all' AS scope FROM major_word WHERE developer_id IS NOT NULL
  UNION ALL
  SELECT *, 'independent' FROM major_word
  WHERE developer_id IS NOT NULL AND NOT is_major AND (snapshot <> 'archive' OR developer IS NOT NULL)
)
SELECT snapshot, scope, developer_id, min(developer) AS developer, count(*) AS app_count,
       CAST(CASE WHEN snapshot = 'snapshot' THEN coalesce(sum(min_installs), 0) ELSE sum(min_installs) END AS BIGINT)
         AS total_installs,
       avg(score) AS avg_score
FROM scoped GROUP BY snapshot, scope, developer_id
