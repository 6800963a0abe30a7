SELECT app_id, updated_at, CAST(year(updated_at) AS INTEGER) AS update_year,
       CAST(floor((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(updated_at)) / 86400000000.0) AS BIGINT) AS days,
       CASE WHEN updated_at IS NOT NULL THEN least(greatest(
         floor((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(updated_at)) / 86400000000.0) / 30.0, 0), 60) END
         AS months
FROM archive_catalog
