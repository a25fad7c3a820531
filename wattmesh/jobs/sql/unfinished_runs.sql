-- Runs still marked started, with the earliest later successful run of the same export.
SELECT s.run_id, s.export_date, s.fetch_ts_utc,
       arg_min(ok.run_id, ok.fetch_ts_utc) AS superseded_by
FROM export_runs s
LEFT JOIN export_runs ok
  ON ok.status = 'SUCCESS' AND ok.export_date = s.export_date AND ok.fetch_ts_utc > s.fetch_ts_utc
WHERE s.status = 'STARTED'
GROUP BY s.run_id, s.export_date, s.fetch_ts_utc
