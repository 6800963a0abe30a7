ind AS (
  SELECT snapshot, genre FROM major_word
  WHERE genre IS NOT NULL AND NOT is_major AND (snapshot <> 'archive' OR developer IS NOT NULL)
),
counts AS (SELECT snapshot, genre, count(*) AS n FROM ind GROUP BY snapshot, genre),
per AS (SELECT snapshot, genre, 100.0 * n / sum(n) OVER (PARTITION BY snapshot) AS share FROM counts),
both_sides AS (
  SELECT o.genre, o.share AS share_old, n.share AS share_new, n.share - o.share AS delta
  FROM per o JOIN per n ON o.genre = n.genre AND o.snapshot = 'archive' AND n.snapshot = 'snapshot'
)
SELECT 'gain' AS direction, genre, share_old, share_new, delta FROM both_sides
QUALIFY row_number() OVER (ORDER BY delta DESC, genre) <= 6
UNION ALL
SELECT 'loss', genre, share_old, share_new, delta FROM both_sides
QUALIFY row_number() OVER (ORDER BY delta ASC, genre) <= 6
