c AS (SELECT content_rating, count(*) AS n FROM store_listings WHERE content_rating IS NOT NULL GROUP BY 1)
SELECT content_rating, n, round_even(100.0 * n / sum(n) OVER (), 1) AS pct FROM c
