c AS (SELECT country, count(*) AS n, avg(score) AS avg_score FROM country_stats WHERE score IS NOT NULL GROUP BY 1)
SELECT country,
       coalesce(CASE country WHEN 'us' THEN 'United States' WHEN 'in' THEN 'India' WHEN 'br' THEN 'Brazil'
                WHEN 'id' THEN 'Indonesia' WHEN 'mx' THEN 'Mexico' WHEN 'gb' THEN 'United Kingdom'
                WHEN 'de' THEN 'Germany' WHEN 'jp' THEN 'Japan' WHEN 'kr' THEN 'South Korea'
                WHEN 'ph' THEN 'Philippines' END, country) AS name,
       n, avg_score, CAST(row_number() OVER (ORDER BY avg_score DESC, country) AS INTEGER) AS rank
FROM c
