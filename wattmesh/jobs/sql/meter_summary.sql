-- One row per meter: identifiers, unit counts, power totals (each unit's integer-rounded
-- power once per bridge row of its location) and sorted lists, stamped with the last
-- successful load's export date and fetch time.
WITH bridge AS (
  SELECT DISTINCT coalesce(lokation_mastr_nummer, '') AS sel, melo, netzanschlusspunkt_mastr_nummer AS san
  FROM cur_netzanschlusspunkte WHERE melo IS NOT NULL AND trim(melo, ' ') <> ''
), stamp AS (
  SELECT export_date, fetch_ts_utc FROM export_runs WHERE status = 'SUCCESS'
  ORDER BY fetch_ts_utc DESC, run_id DESC LIMIT 1
), ids AS (
  SELECT melo, min(sel) AS sel, min(san) AS san,
         list_sort(list(DISTINCT sel)) AS sel_list, list_sort(list(DISTINCT san)) AS san_list
  FROM bridge GROUP BY melo
), solar AS (
  SELECT b.melo, count(DISTINCT u.einheit_mastr_nummer) AS n,
         sum(CASE WHEN regexp_full_match(u.bruttoleistung_raw, '[0-9]+(\.[0-9]+)?')
                  THEN try_cast(u.bruttoleistung_raw AS DECIMAL(38, 0)) END) AS total,
         list_sort(list(DISTINCT u.namestromerzeugungseinheit) FILTER (WHERE u.namestromerzeugungseinheit IS NOT NULL)) AS names,
         list_sort(list(DISTINCT u.einheit_mastr_nummer) FILTER (WHERE u.einheit_mastr_nummer IS NOT NULL)) AS units
  FROM bridge b LEFT JOIN cur_einheiten_solar u ON u.lokation_mastr_nummer = b.sel AND b.sel <> ''
  GROUP BY b.melo
), storage AS (
  SELECT b.melo, count(DISTINCT u.einheit_mastr_nummer) AS n,
         sum(CASE WHEN regexp_full_match(u.bruttoleistung_raw, '[0-9]+(\.[0-9]+)?')
                  THEN try_cast(u.bruttoleistung_raw AS DECIMAL(38, 0)) END) AS total,
         list_sort(list(DISTINCT u.namestromerzeugungseinheit) FILTER (WHERE u.namestromerzeugungseinheit IS NOT NULL)) AS names,
         list_sort(list(DISTINCT u.einheit_mastr_nummer) FILTER (WHERE u.einheit_mastr_nummer IS NOT NULL)) AS units
  FROM bridge b LEFT JOIN cur_einheiten_stromspeicher u ON u.lokation_mastr_nummer = b.sel AND b.sel <> ''
  GROUP BY b.melo
)
SELECT i.melo, i.sel, i.san, i.sel_list, i.san_list,
       coalesce(s.n, 0)::BIGINT AS solar_units, coalesce(s.total, 0)::DECIMAL(38, 0) AS total_solar_kwp,
       coalesce(b.n, 0)::BIGINT AS storage_units, coalesce(b.total, 0)::DECIMAL(38, 0) AS total_storage_kw,
       coalesce(s.names, []::VARCHAR[]) AS solar_names, coalesce(b.names, []::VARCHAR[]) AS storage_names,
       coalesce(s.units, []::VARCHAR[]) AS raw_solar_list, coalesce(b.units, []::VARCHAR[]) AS raw_storage_list,
       (SELECT export_date FROM stamp) AS export_date, (SELECT fetch_ts_utc FROM stamp) AS built_at_utc
FROM ids i LEFT JOIN solar s ON s.melo = i.melo LEFT JOIN storage b ON b.melo = i.melo
