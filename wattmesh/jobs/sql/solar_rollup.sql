-- Per meter: distinct solar units, total integer-rounded power (once per bridge row),
-- sorted distinct names and unit ids.
WITH bridge AS (
  SELECT DISTINCT coalesce(lokation_mastr_nummer, '') AS sel, melo, netzanschlusspunkt_mastr_nummer AS san
  FROM cur_netzanschlusspunkte WHERE melo IS NOT NULL AND trim(melo, ' ') <> ''
), j AS (
  SELECT b.melo, u.einheit_mastr_nummer AS unit, u.namestromerzeugungseinheit AS name,
         CASE WHEN regexp_full_match(u.bruttoleistung_raw, '[0-9]+(\.[0-9]+)?')
              THEN try_cast(u.bruttoleistung_raw AS DECIMAL(38, 0)) END AS power
  FROM bridge b LEFT JOIN cur_einheiten_solar u ON u.lokation_mastr_nummer = b.sel AND b.sel <> ''
)
SELECT melo,
       count(DISTINCT unit)::BIGINT AS solar_units,
       sum(power)::DECIMAL(38, 0) AS total_solar_kwp,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []::VARCHAR[]) AS solar_names,
       coalesce(list_sort(list(DISTINCT unit) FILTER (WHERE unit IS NOT NULL)), []::VARCHAR[]) AS raw_solar_list
FROM j GROUP BY melo
