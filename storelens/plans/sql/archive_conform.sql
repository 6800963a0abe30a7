SELECT * FROM archive_catalog
