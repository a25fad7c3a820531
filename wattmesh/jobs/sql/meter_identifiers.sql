-- Per meter: sorted distinct locations and connection points, and the smallest of each.
WITH bridge AS (
  SELECT DISTINCT coalesce(lokation_mastr_nummer, '') AS sel, melo, netzanschlusspunkt_mastr_nummer AS san
  FROM cur_netzanschlusspunkte WHERE melo IS NOT NULL AND trim(melo, ' ') <> ''
)
SELECT melo, min(sel) AS sel, min(san) AS san,
       list_sort(list(DISTINCT sel)) AS sel_list, list_sort(list(DISTINCT san)) AS san_list
FROM bridge GROUP BY melo
