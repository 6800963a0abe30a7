us AS (
  SELECT * FROM detail_payloads WHERE country = 'us'
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY seq DESC) = 1
),
v AS (SELECT *, coalesce(TRY_CAST(payload ->> '$.minInstalls' AS BIGINT), 0) AS inst FROM us)
SELECT app_id,
       CASE WHEN payload IS NULL THEN 'failed' WHEN inst < 100000 THEN 'skipped_low_installs' ELSE 'done' END
         AS status,
       CASE WHEN payload IS NOT NULL THEN inst END AS min_installs,
       CASE WHEN payload IS NULL THEN left(error, 1000) END AS error,
       fetched_at AS processed_at
FROM v
