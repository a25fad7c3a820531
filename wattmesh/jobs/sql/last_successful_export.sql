-- The most recent successful load (greatest fetch time, then run id).
SELECT run_id, export_date, fetch_ts_utc FROM export_runs WHERE status = 'SUCCESS'
ORDER BY fetch_ts_utc DESC, run_id DESC LIMIT 1
