-- Per meter of the connection points: any location, any point number, presence.
SELECT melo,
       max(CASE WHEN lokation_mastr_nummer IS NOT NULL AND trim(lokation_mastr_nummer, ' ') <> '' THEN 1 ELSE 0 END)::INTEGER AS has_sel_in_mastr,
       max(CASE WHEN netzanschlusspunkt_mastr_nummer IS NOT NULL AND trim(netzanschlusspunkt_mastr_nummer, ' ') <> '' THEN 1 ELSE 0 END)::INTEGER AS has_san_in_mastr,
       1::INTEGER AS melo_present_in_mastr
FROM cur_netzanschlusspunkte
WHERE melo IS NOT NULL AND trim(melo, ' ') <> ''
GROUP BY melo
