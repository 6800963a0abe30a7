c AS (SELECT country, count(*) AS n_rows, avg(score) AS avg_score, CAST(sum(min_installs) AS BIGINT) AS total_installs
      FROM country_stats GROUP BY country)
SELECT *, CAST(row_number() OVER (ORDER BY total_installs DESC NULLS LAST, country) AS INTEGER) AS rank
FROM c QUALIFY rank <= 20
