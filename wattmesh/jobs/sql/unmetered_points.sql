-- Distinct (location, point) of connection points without a meter.
SELECT DISTINCT lokation_mastr_nummer AS sel, netzanschlusspunkt_mastr_nummer AS san
FROM cur_netzanschlusspunkte
WHERE melo IS NULL OR trim(melo, ' ') = ''
