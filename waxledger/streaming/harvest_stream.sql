SELECT * FROM ${harvest_catalog}
