SELECT * FROM company_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM company_snapshots)
