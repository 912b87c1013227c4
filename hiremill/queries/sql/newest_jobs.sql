SELECT * FROM job_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM job_snapshots)
