-- Meter-location pairs reached through two or more connection points, with the units there.
WITH bridge AS (
  SELECT DISTINCT coalesce(lokation_mastr_nummer, '') AS sel, melo, netzanschlusspunkt_mastr_nummer AS san
  FROM cur_netzanschlusspunkte WHERE melo IS NOT NULL AND trim(melo, ' ') <> ''
), pairs AS (
  SELECT melo, sel, count(DISTINCT san) AS san_count FROM bridge WHERE sel <> '' GROUP BY melo, sel
  HAVING count(DISTINCT san) >= 2
)
SELECT p.melo, p.sel, p.san_count::BIGINT AS san_count,
       (SELECT count(DISTINCT u.einheit_mastr_nummer) FROM cur_einheiten_solar u WHERE u.lokation_mastr_nummer = p.sel)::BIGINT AS solar_units,
       (SELECT count(DISTINCT u.einheit_mastr_nummer) FROM cur_einheiten_stromspeicher u WHERE u.lokation_mastr_nummer = p.sel)::BIGINT AS storage_units
FROM pairs p
