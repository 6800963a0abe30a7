r AS (SELECT genre, score FROM archive_catalog WHERE genre IS NOT NULL AND score > 0),
q AS (
  SELECT genre, count(*) AS n, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
         quantile_cont(score, 0.75) AS q3 FROM r GROUP BY genre
),
w AS (
  SELECT q.genre, min(r.score) FILTER (WHERE r.score >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
         max(r.score) FILTER (WHERE r.score <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
  FROM q JOIN r USING (genre) GROUP BY q.genre
)
SELECT q.genre, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, w.whisker_lo, w.whisker_hi,
       (SELECT count(*) FROM r WHERE r.genre = q.genre AND (r.score < w.whisker_lo OR r.score > w.whisker_hi))
         AS n_outliers
FROM q JOIN w USING (genre)
