-- Units whose location is missing or reached by no meter, with the reason.
WITH bridge AS (
  SELECT DISTINCT coalesce(lokation_mastr_nummer, '') AS sel, melo, netzanschlusspunkt_mastr_nummer AS san
  FROM cur_netzanschlusspunkte WHERE melo IS NOT NULL AND trim(melo, ' ') <> ''
), units AS (
  SELECT 'einheiten_solar' AS dataset, einheit_mastr_nummer, lokation_mastr_nummer FROM cur_einheiten_solar
  UNION ALL
  SELECT 'einheiten_stromspeicher', einheit_mastr_nummer, lokation_mastr_nummer FROM cur_einheiten_stromspeicher
)
SELECT dataset, einheit_mastr_nummer, lokation_mastr_nummer,
       CASE WHEN lokation_mastr_nummer IS NULL THEN 'NO_LOCATION'
            WHEN lokation_mastr_nummer IN (SELECT lokation_mastr_nummer FROM cur_netzanschlusspunkte
                                           WHERE lokation_mastr_nummer IS NOT NULL) THEN 'LOCATION_WITHOUT_METER'
            ELSE 'UNKNOWN_LOCATION' END AS reason
FROM units
WHERE lokation_mastr_nummer IS NULL OR lokation_mastr_nummer NOT IN (SELECT sel FROM bridge)
