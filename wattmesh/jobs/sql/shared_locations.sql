-- Locations serving two or more meters, with the units there.
WITH bridge AS (
  SELECT DISTINCT coalesce(lokation_mastr_nummer, '') AS sel, melo, netzanschlusspunkt_mastr_nummer AS san
  FROM cur_netzanschlusspunkte WHERE melo IS NOT NULL AND trim(melo, ' ') <> ''
), locs AS (
  SELECT sel, count(DISTINCT melo) AS meter_count, list_sort(list(DISTINCT melo)) AS melos
  FROM bridge WHERE sel <> '' GROUP BY sel HAVING count(DISTINCT melo) >= 2
)
SELECT l.sel, l.meter_count::BIGINT AS meter_count, l.melos,
       (SELECT count(DISTINCT u.einheit_mastr_nummer) FROM cur_einheiten_solar u WHERE u.lokation_mastr_nummer = l.sel)::BIGINT AS solar_units,
       (SELECT count(DISTINCT u.einheit_mastr_nummer) FROM cur_einheiten_stromspeicher u WHERE u.lokation_mastr_nummer = l.sel)::BIGINT AS storage_units
FROM locs l
