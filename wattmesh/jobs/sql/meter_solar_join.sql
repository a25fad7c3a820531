-- Bridge rows with the solar units at their location; bridge rows without a unit once.
WITH bridge AS (
  SELECT DISTINCT coalesce(lokation_mastr_nummer, '') AS sel, melo, netzanschlusspunkt_mastr_nummer AS san
  FROM cur_netzanschlusspunkte WHERE melo IS NOT NULL AND trim(melo, ' ') <> ''
)
SELECT b.melo, b.sel, b.san, u.einheit_mastr_nummer, u.bruttoleistung_raw, u.namestromerzeugungseinheit
FROM bridge b LEFT JOIN cur_einheiten_solar u ON u.lokation_mastr_nummer = b.sel AND b.sel <> ''
