-- Current rows per dataset and run id, with the run's ledger status.
WITH cur AS (
  SELECT 'netzanschlusspunkte' AS dataset, run_id, export_date FROM cur_netzanschlusspunkte
  UNION ALL SELECT 'lokationen', run_id, export_date FROM cur_lokationen
  UNION ALL SELECT 'einheiten_solar', run_id, export_date FROM cur_einheiten_solar
  UNION ALL SELECT 'einheiten_stromspeicher', run_id, export_date FROM cur_einheiten_stromspeicher
)
SELECT c.dataset, c.run_id, count(*)::BIGINT AS rows, list_sort(list(DISTINCT c.export_date)) AS export_dates,
       any_value(r.status) AS ledger_status
FROM cur c LEFT JOIN export_runs r ON r.run_id = c.run_id
GROUP BY c.dataset, c.run_id
