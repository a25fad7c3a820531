-- Every customer row with the summary row and presence flags of its exact metering code
-- and its match status.
WITH bridge AS (
  SELECT DISTINCT coalesce(lokation_mastr_nummer, '') AS sel, melo, netzanschlusspunkt_mastr_nummer AS san
  FROM cur_netzanschlusspunkte WHERE melo IS NOT NULL AND trim(melo, ' ') <> ''
), ids AS (
  SELECT melo, min(sel) AS sel, min(san) AS san FROM bridge GROUP BY melo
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
), summary AS (
  SELECT i.melo, i.sel, i.san,
         coalesce(s.n, 0)::BIGINT AS solar_units, coalesce(s.total, 0)::DECIMAL(38, 0) AS total_solar_kwp,
         coalesce(b.n, 0)::BIGINT AS storage_units, coalesce(b.total, 0)::DECIMAL(38, 0) AS total_storage_kw,
         coalesce(s.names, []::VARCHAR[]) AS solar_names, coalesce(b.names, []::VARCHAR[]) AS storage_names,
         coalesce(s.units, []::VARCHAR[]) AS raw_solar_list, coalesce(b.units, []::VARCHAR[]) AS raw_storage_list
  FROM ids i LEFT JOIN solar s ON s.melo = i.melo LEFT JOIN storage b ON b.melo = i.melo
), presence AS (
  SELECT melo,
         max(CASE WHEN lokation_mastr_nummer IS NOT NULL AND trim(lokation_mastr_nummer, ' ') <> '' THEN 1 ELSE 0 END) AS has_sel,
         max(CASE WHEN netzanschlusspunkt_mastr_nummer IS NOT NULL AND trim(netzanschlusspunkt_mastr_nummer, ' ') <> '' THEN 1 ELSE 0 END) AS has_san
  FROM cur_netzanschlusspunkte WHERE melo IS NOT NULL AND trim(melo, ' ') <> '' GROUP BY melo
)
SELECT c.meteringcode, c.crm_customer_id, c.crm_account_id, c.gcid, c.abn_nr, c.abn_plz, c.abn_ort,
       c.abn_strasse, c.abn_hausnr,
       s.melo, s.sel, s.san, s.solar_units, s.total_solar_kwp, s.storage_units, s.total_storage_kw,
       s.solar_names, s.storage_names, s.raw_solar_list, s.raw_storage_list,
       (p.melo IS NOT NULL)::INTEGER AS melo_present_in_mastr,
       coalesce(p.has_sel, 0)::INTEGER AS has_sel_in_mastr,
       coalesce(p.has_san, 0)::INTEGER AS has_san_in_mastr,
       CASE WHEN c.meteringcode IS NULL THEN 'CUSTOMER_NO_MELO'
            WHEN p.melo IS NULL THEN 'NO_MATCH'
            WHEN p.has_sel = 1 AND p.has_san = 1 AND coalesce(s.solar_units, 0) + coalesce(s.storage_units, 0) > 0 THEN 'MATCH'
            WHEN p.has_sel = 1 AND p.has_san = 1 THEN 'MISSING_UNITS'
            ELSE 'INCOMPLETE_MASTR_MAPPING' END AS match_status
FROM customer_register c
LEFT JOIN summary s ON s.melo = c.meteringcode
LEFT JOIN presence p ON p.melo = c.meteringcode
