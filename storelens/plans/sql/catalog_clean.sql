SELECT snapshot, app_id,
       coalesce(genre IS NOT NULL AND score IS NOT NULL AND min_installs IS NOT NULL AND score > 0
                AND min_installs >= 1000, false) AS category_profile,
       coalesce(genre IS NOT NULL AND score IS NOT NULL AND min_installs IS NOT NULL AND title IS NOT NULL
                AND score > 0 AND min_installs > 0, false) AS app_profile
FROM catalog
