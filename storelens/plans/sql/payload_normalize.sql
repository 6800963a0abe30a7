d AS (
  SELECT * FROM detail_payloads WHERE payload IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY fetched_at) = 1
)
SELECT seq, app_id, country, fetched_at,
  CASE WHEN json_type(payload, '$.title') = 'VARCHAR' THEN payload ->> '$.title' END AS title,
  CASE WHEN json_type(payload, '$.installs') = 'VARCHAR' THEN payload ->> '$.installs' END AS installs,
  CASE WHEN json_type(payload, '$.minInstalls') IN ('UBIGINT', 'BIGINT')
       THEN CAST(payload ->> '$.minInstalls' AS BIGINT) END AS min_installs,
  CASE WHEN json_type(payload, '$.maxInstalls') IS NULL
       THEN CASE WHEN json_type(payload, '$.realInstalls') IN ('UBIGINT', 'BIGINT')
                 THEN CAST(payload ->> '$.realInstalls' AS BIGINT) END
       WHEN json_type(payload, '$.maxInstalls') IN ('UBIGINT', 'BIGINT')
       THEN CAST(payload ->> '$.maxInstalls' AS BIGINT) END AS max_installs,
  CASE WHEN json_type(payload, '$.score') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(payload ->> '$.score' AS DOUBLE) END AS score,
  CASE WHEN json_type(payload, '$.ratings') IN ('UBIGINT', 'BIGINT')
       THEN CAST(payload ->> '$.ratings' AS BIGINT) END AS ratings,
  CASE WHEN json_type(payload, '$.reviews') IN ('UBIGINT', 'BIGINT')
       THEN CAST(payload ->> '$.reviews' AS BIGINT) END AS reviews,
  CASE WHEN json_type(payload, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(payload ->> '$.price' AS DOUBLE) END AS price,
  CASE WHEN json_type(payload, '$.free') = 'BOOLEAN' THEN CAST(payload ->> '$.free' AS BOOLEAN) END AS free,
  CASE WHEN json_type(payload, '$.currency') = 'VARCHAR' THEN payload ->> '$.currency' END AS currency,
  CASE WHEN json_type(payload, '$.developer') = 'VARCHAR' THEN payload ->> '$.developer' END AS developer,
  CASE WHEN json_type(payload, '$.developerId') = 'VARCHAR' THEN payload ->> '$.developerId' END AS developer_id,
  CASE WHEN json_type(payload, '$.genre') = 'VARCHAR' THEN payload ->> '$.genre' END AS genre,
  CASE WHEN json_type(payload, '$.genreId') = 'VARCHAR' THEN payload ->> '$.genreId' END AS genre_id,
  CASE WHEN json_type(payload, '$.contentRating') = 'VARCHAR' THEN payload ->> '$.contentRating' END
    AS content_rating,
  CASE WHEN json_type(payload, '$.adSupported') = 'BOOLEAN'
       THEN CAST(payload ->> '$.adSupported' AS BOOLEAN) END AS ad_supported,
  CASE WHEN json_type(payload, '$.containsAds') IS NULL THEN false
       WHEN json_type(payload, '$.containsAds') = 'BOOLEAN'
       THEN CAST(payload ->> '$.containsAds' AS BOOLEAN) END AS contains_ads,
  CASE WHEN json_type(payload, '$.inAppPurchases') IS NULL
       THEN CASE WHEN json_type(payload, '$.offersIAP') = 'BOOLEAN'
                 THEN CAST(payload ->> '$.offersIAP' AS BOOLEAN) END
       WHEN json_type(payload, '$.inAppPurchases') = 'BOOLEAN'
       THEN CAST(payload ->> '$.inAppPurchases' AS BOOLEAN) END AS in_app_purchases,
  CASE WHEN json_type(payload, '$.updated') IN ('UBIGINT', 'BIGINT')
       THEN CAST(payload ->> '$.updated' AS BIGINT) END AS updated,
  CASE WHEN json_type(payload, '$.version') = 'VARCHAR' THEN payload ->> '$.version' END AS version,
  CASE WHEN json_type(payload, '$.histogram') = 'ARRAY'
       THEN CAST(json_extract(payload, '$.histogram') AS BIGINT[]) END AS histogram
FROM d
