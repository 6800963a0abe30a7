SELECT app_id,
       CASE WHEN free IS NULL THEN NULL WHEN NOT free THEN 'Paid Premium'
            WHEN coalesce(contains_ads, false) AND coalesce(offers_iap, false) THEN 'Hybrid (Ads + IAP)'
            WHEN coalesce(contains_ads, false) THEN 'Ad-Supported Only'
            WHEN coalesce(offers_iap, false) THEN 'IAP Only' ELSE 'Purely Free' END AS model
FROM snapshot_catalog
