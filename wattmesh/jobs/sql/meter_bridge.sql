-- Distinct (location, meter, point) triples of connection points with a meter.
SELECT DISTINCT coalesce(lokation_mastr_nummer, '') AS sel, melo, netzanschlusspunkt_mastr_nummer AS san
FROM cur_netzanschlusspunkte
WHERE melo IS NOT NULL AND trim(melo, ' ') <> ''
