us AS (
  SELECT * FROM detail_payloads WHERE country = 'us'
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY seq DESC) = 1
),
done AS (
  SELECT * FROM us
  WHERE payload IS NOT NULL AND coalesce(TRY_CAST(payload ->> '$.minInstalls' AS BIGINT), 0) >= 100000
),
b AS (
  SELECT app_id,
         CASE WHEN json_type(payload, '$.title') = 'VARCHAR' THEN payload ->> '$.title' END AS title,
         CASE WHEN json_type(payload, '$.description') = 'VARCHAR' THEN payload ->> '$.description' END AS description,
         NULL AS summary,
         CASE WHEN json_type(payload, '$.installs') = 'VARCHAR' THEN payload ->> '$.installs' END AS installs,
         CASE WHEN json_type(payload, '$.minInstalls') IN ('UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.minInstalls' AS BIGINT) END AS min_installs,
         CASE WHEN json_type(payload, '$.maxInstalls') IS NULL THEN CASE WHEN json_type(payload, '$.realInstalls') IN ('UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.realInstalls' AS BIGINT) END WHEN json_type(payload, '$.maxInstalls') IN ('UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.maxInstalls' AS BIGINT) END AS max_installs,
         CASE WHEN json_type(payload, '$.score') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.score' AS DOUBLE) END AS score,
         CASE WHEN json_type(payload, '$.ratings') IN ('UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.ratings' AS BIGINT) END AS ratings,
         CASE WHEN json_type(payload, '$.reviews') IN ('UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.reviews' AS BIGINT) END AS reviews,
         CASE WHEN json_type(payload, '$.histogram') = 'ARRAY' THEN '[' || array_to_string(CAST(json_extract(payload, '$.histogram') AS BIGINT[]), ', ') || ']' END AS histogram,
         CASE WHEN json_type(payload, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.price' AS DOUBLE) END AS price,
         CASE WHEN json_type(payload, '$.free') = 'BOOLEAN' THEN CAST(payload ->> '$.free' AS BOOLEAN) END AS free,
         CASE WHEN json_type(payload, '$.currency') = 'VARCHAR' THEN payload ->> '$.currency' END AS currency,
         false AS sale,
         NULL AS original_price,
         CASE WHEN json_type(payload, '$.developer') = 'VARCHAR' THEN payload ->> '$.developer' END AS developer,
         CASE WHEN json_type(payload, '$.developerId') = 'VARCHAR' THEN payload ->> '$.developerId' END AS developer_id,
         NULL AS developer_email,
         NULL AS developer_website,
         CASE WHEN json_type(payload, '$.genre') = 'VARCHAR' THEN payload ->> '$.genre' END AS genre,
         CASE WHEN json_type(payload, '$.genreId') = 'VARCHAR' THEN payload ->> '$.genreId' END AS genre_id,
         NULL AS categories,
         NULL AS screenshots,
         CASE WHEN json_type(payload, '$.contentRating') = 'VARCHAR' THEN payload ->> '$.contentRating' END AS content_rating,
         CASE WHEN json_type(payload, '$.adSupported') = 'BOOLEAN' THEN CAST(payload ->> '$.adSupported' AS BOOLEAN) END AS ad_supported,
         CASE WHEN json_type(payload, '$.containsAds') IS NULL THEN false WHEN json_type(payload, '$.containsAds') = 'BOOLEAN' THEN CAST(payload ->> '$.containsAds' AS BOOLEAN) END AS contains_ads,
         CASE WHEN json_type(payload, '$.inAppPurchases') IS NULL THEN CASE WHEN json_type(payload, '$.offersIAP') = 'BOOLEAN' THEN CAST(payload ->> '$.offersIAP' AS BOOLEAN) END WHEN json_type(payload, '$.inAppPurchases') = 'BOOLEAN' THEN CAST(payload ->> '$.inAppPurchases' AS BOOLEAN) END AS in_app_purchases,
         NULL AS size,
         NULL AS android_version,
         CASE WHEN json_type(payload, '$.updated') IN ('UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.updated' AS BIGINT) END AS updated,
         CASE WHEN json_type(payload, '$.version') = 'VARCHAR' THEN payload ->> '$.version' END AS version,
         NULL AS recent_changes,
         fetched_at AS scraped_at
  FROM done
)
SELECT coalesce(s.app_id, b.app_id) AS app_id,
       CASE WHEN b.app_id IS NOT NULL THEN b.title ELSE s.title END AS title,
       CASE WHEN s.app_id IS NOT NULL THEN s.description ELSE b.description END AS description,
       CASE WHEN s.app_id IS NOT NULL THEN s.summary ELSE b.summary END AS summary,
       CASE WHEN b.app_id IS NOT NULL THEN b.installs ELSE s.installs END AS installs,
       CASE WHEN b.app_id IS NOT NULL THEN b.min_installs ELSE s.min_installs END AS min_installs,
       CASE WHEN b.app_id IS NOT NULL THEN b.max_installs ELSE s.max_installs END AS max_installs,
       CASE WHEN b.app_id IS NOT NULL THEN b.score ELSE s.score END AS score,
       CASE WHEN b.app_id IS NOT NULL THEN b.ratings ELSE s.ratings END AS ratings,
       CASE WHEN b.app_id IS NOT NULL THEN b.reviews ELSE s.reviews END AS reviews,
       CASE WHEN s.app_id IS NOT NULL THEN s.histogram ELSE b.histogram END AS histogram,
       CASE WHEN s.app_id IS NOT NULL THEN s.price ELSE b.price END AS price,
       CASE WHEN s.app_id IS NOT NULL THEN s.free ELSE b.free END AS free,
       CASE WHEN s.app_id IS NOT NULL THEN s.currency ELSE b.currency END AS currency,
       CASE WHEN s.app_id IS NOT NULL THEN s.sale ELSE b.sale END AS sale,
       CASE WHEN s.app_id IS NOT NULL THEN s.original_price ELSE b.original_price END AS original_price,
       CASE WHEN s.app_id IS NOT NULL THEN s.developer ELSE b.developer END AS developer,
       CASE WHEN s.app_id IS NOT NULL THEN s.developer_id ELSE b.developer_id END AS developer_id,
       CASE WHEN s.app_id IS NOT NULL THEN s.developer_email ELSE b.developer_email END AS developer_email,
       CASE WHEN s.app_id IS NOT NULL THEN s.developer_website ELSE b.developer_website END AS developer_website,
       CASE WHEN s.app_id IS NOT NULL THEN s.genre ELSE b.genre END AS genre,
       CASE WHEN s.app_id IS NOT NULL THEN s.genre_id ELSE b.genre_id END AS genre_id,
       CASE WHEN s.app_id IS NOT NULL THEN s.categories ELSE b.categories END AS categories,
       CASE WHEN s.app_id IS NOT NULL THEN s.screenshots ELSE b.screenshots END AS screenshots,
       CASE WHEN s.app_id IS NOT NULL THEN s.content_rating ELSE b.content_rating END AS content_rating,
       CASE WHEN s.app_id IS NOT NULL THEN s.ad_supported ELSE b.ad_supported END AS ad_supported,
       CASE WHEN s.app_id IS NOT NULL THEN s.contains_ads ELSE b.contains_ads END AS contains_ads,
       CASE WHEN s.app_id IS NOT NULL THEN s.in_app_purchases ELSE b.in_app_purchases END AS in_app_purchases,
       CASE WHEN s.app_id IS NOT NULL THEN s.size ELSE b.size END AS size,
       CASE WHEN s.app_id IS NOT NULL THEN s.android_version ELSE b.android_version END AS android_version,
       CASE WHEN s.app_id IS NOT NULL THEN s.updated ELSE b.updated END AS updated,
       CASE WHEN s.app_id IS NOT NULL THEN s.version ELSE b.version END AS version,
       CASE WHEN s.app_id IS NOT NULL THEN s.recent_changes ELSE b.recent_changes END AS recent_changes,
       CASE WHEN b.app_id IS NOT NULL THEN b.scraped_at ELSE s.scraped_at END AS scraped_at
FROM store_listings s FULL OUTER JOIN b ON s.app_id = b.app_id
