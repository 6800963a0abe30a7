us AS (
  SELECT * FROM detail_payloads WHERE country = 'us'
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY seq DESC) = 1
),
adm AS (
  SELECT app_id, fetched_at, payload, error, coalesce(TRY_CAST(payload ->> '$.minInstalls' AS BIGINT), 0) AS inst,
         CASE WHEN payload IS NULL THEN 'failed'
              WHEN coalesce(TRY_CAST(payload ->> '$.minInstalls' AS BIGINT), 0) < 100000 THEN 'skipped_low_installs'
              ELSE 'done' END AS st
  FROM us
)
SELECT q.app_id,
       CASE WHEN a.app_id IS NULL THEN q.status ELSE a.st END AS status,
       CASE WHEN a.app_id IS NULL THEN q.min_installs WHEN a.st = 'failed' THEN NULL ELSE a.inst END AS min_installs,
       q.source_count, q.first_discovered_at, q.last_discovered_at,
       CASE WHEN a.app_id IS NULL THEN q.processed_at ELSE a.fetched_at END AS processed_at,
       CASE WHEN a.app_id IS NULL THEN q.last_error WHEN a.st = 'failed' THEN left(a.error, 1000) END AS last_error
FROM crawl_queue q LEFT JOIN adm a ON q.app_id = a.app_id
