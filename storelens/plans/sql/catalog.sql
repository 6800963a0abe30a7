archive_catalog AS (
  SELECT 'archive' AS snapshot, app_id, title, genre, developer, developer_id,
         CAST(NULL AS VARCHAR) AS content_rating,
         CASE WHEN regexp_full_match(min_installs, '[0-9]+(\.[0-9]*)?')
              THEN CAST(regexp_extract(min_installs, '^([0-9]+)', 1) AS BIGINT) END AS min_installs,
         ratings, reviews,
         CASE WHEN lower(CAST(score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE score END AS score,
         price, min_price AS iap_min_price, max_price AS iap_max_price,
         CASE free WHEN 1 THEN true WHEN 0 THEN false END AS free,
         CASE contains_ads WHEN 1 THEN true WHEN 0 THEN false END AS contains_ads,
         CASE ad_supported WHEN 1 THEN true WHEN 0 THEN false END AS ad_supported,
         CASE offers_iap WHEN 1 THEN true WHEN 0 THEN false END AS offers_iap,
         [histogram1, histogram2, histogram3, histogram4, histogram5] AS histogram,
         released_year, screenshot_count AS n_screenshots,
         coalesce(try_strptime(date_updated, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(date_updated, '%b %d, %Y')) AS updated_at
  FROM archive_listings
),
snapshot_catalog AS (
  SELECT 'snapshot' AS snapshot, app_id, title, genre, developer, developer_id, content_rating,
         min_installs, ratings, reviews, score, price,
         CAST(NULL AS DOUBLE) AS iap_min_price, CAST(NULL AS DOUBLE) AS iap_max_price,
         free, contains_ads, ad_supported, in_app_purchases AS offers_iap,
         CASE WHEN regexp_full_match(histogram, '\s*\[\s*(-?[0-9]+\s*(,\s*-?[0-9]+\s*)*)?\]\s*')
              THEN CAST(histogram AS BIGINT[]) END AS histogram,
         CAST(NULL AS INTEGER) AS released_year,
         CAST(try(json_array_length(screenshots)) AS INTEGER) AS n_screenshots,
         make_timestamp(updated * 1000000) AS updated_at
  FROM store_listings
),
catalog AS (
  SELECT * FROM archive_catalog UNION ALL SELECT * FROM snapshot_catalog
),
publisher_regex AS (
  SELECT string_agg(regexp_replace(lower(pattern), '([^a-z0-9 ])', '\\\1', 'g'), '|') AS alternation
  FROM major_publishers WHERE pattern IS NOT NULL AND pattern <> ''
),
major_word AS (
  SELECT c.*, coalesce(regexp_matches(lower(c.developer),
           '(^|[^\p{L}\p{N}_])(' || r.alternation || ')($|[^\p{L}\p{N}_])'), false) AS is_major
  FROM catalog c, publisher_regex r
),
major_substring AS (
  SELECT c.*, coalesce(c.developer IS NOT NULL AND EXISTS (
           SELECT 1 FROM major_publishers p
           WHERE p.pattern IS NOT NULL AND p.pattern <> '' AND contains(lower(c.developer), lower(p.pattern))),
           false) AS is_major
  FROM catalog c
)
