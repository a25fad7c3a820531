-- Per export date: attempts, outcomes, first and last fetch, latest status.
SELECT export_date,
       count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 'SUCCESS')::BIGINT AS successes,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failures,
       count(*) FILTER (WHERE status = 'STARTED')::BIGINT AS unfinished,
       min(fetch_ts_utc) AS first_fetch, max(fetch_ts_utc) AS last_fetch,
       arg_max(status, (fetch_ts_utc, run_id)) AS last_status
FROM export_runs GROUP BY export_date
