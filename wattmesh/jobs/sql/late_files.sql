-- Files that landed after a newer export had started landing.
WITH files AS (
  SELECT export_date, source_file, min(landed_at) AS landed_at, count(*) AS rows
  FROM register_records GROUP BY export_date, source_file
), starts AS (
  SELECT export_date, min(landed_at) AS start FROM register_records GROUP BY export_date
), firsts AS (
  SELECT a.export_date, arg_min(b.export_date, (b.start, b.export_date)) AS newer_export, min(b.start) AS first_newer
  FROM starts a JOIN starts b ON b.export_date > a.export_date
  GROUP BY a.export_date
)
SELECT f.export_date, f.source_file, f.landed_at, x.newer_export, x.first_newer, f.rows::BIGINT AS rows
FROM files f JOIN firsts x ON x.export_date = f.export_date
WHERE f.landed_at > x.first_newer
