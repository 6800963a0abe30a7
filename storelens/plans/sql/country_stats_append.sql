us AS (
  SELECT * FROM detail_payloads WHERE country = 'us'
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY seq DESC) = 1
),
done AS (
  SELECT app_id FROM us
  WHERE payload IS NOT NULL AND coalesce(TRY_CAST(payload ->> '$.minInstalls' AS BIGINT), 0) >= 100000
),
rows_ AS (
  SELECT d.*, CAST(d.fetched_at AS DATE) AS scrape_date FROM detail_payloads d
  WHERE d.payload IS NOT NULL AND d.app_id IN (SELECT app_id FROM done)
),
firsts AS (
  SELECT * FROM rows_ QUALIFY row_number() OVER (PARTITION BY app_id, country, scrape_date ORDER BY seq) = 1
),
new_rows AS (
  SELECT app_id, country,
         CASE WHEN json_type(payload, '$.installs') = 'VARCHAR' THEN payload ->> '$.installs' END AS installs,
         CASE WHEN json_type(payload, '$.minInstalls') IN ('UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.minInstalls' AS BIGINT) END AS min_installs,
         CASE WHEN json_type(payload, '$.score') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.score' AS DOUBLE) END AS score,
         CASE WHEN json_type(payload, '$.ratings') IN ('UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.ratings' AS BIGINT) END AS ratings,
         CASE WHEN json_type(payload, '$.reviews') IN ('UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.reviews' AS BIGINT) END AS reviews,
         CASE WHEN json_type(payload, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.price' AS DOUBLE) END AS price,
         CASE WHEN json_type(payload, '$.free') = 'BOOLEAN' THEN CAST(payload ->> '$.free' AS BOOLEAN) END AS free,
         scrape_date, fetched_at AS scraped_at
  FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM country_stats c
                    WHERE c.app_id = f.app_id AND c.country = f.country AND c.scrape_date = f.scrape_date)
)
SELECT app_id, country, installs, min_installs, score, ratings, reviews, price, free, scrape_date, scraped_at
FROM country_stats
UNION ALL
SELECT * FROM new_rows
