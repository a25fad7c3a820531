-- The columns the summary reads from the three current tables, values unchanged.
SELECT 'netzanschlusspunkte' AS dataset, netzanschlusspunkt_mastr_nummer AS key, lokation_mastr_nummer, melo,
       NULL::VARCHAR AS bruttoleistung_raw, NULL::VARCHAR AS namestromerzeugungseinheit
FROM cur_netzanschlusspunkte
UNION ALL
SELECT 'einheiten_solar', einheit_mastr_nummer, lokation_mastr_nummer, NULL, bruttoleistung_raw, namestromerzeugungseinheit
FROM cur_einheiten_solar
UNION ALL
SELECT 'einheiten_stromspeicher', einheit_mastr_nummer, lokation_mastr_nummer, NULL, bruttoleistung_raw,
       namestromerzeugungseinheit
FROM cur_einheiten_stromspeicher
