SELECT * FROM snapshot_catalog
