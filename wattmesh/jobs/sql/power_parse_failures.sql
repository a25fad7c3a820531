-- Power values present but not numbers (digits, optionally '.' and digits).
WITH cells AS (
  SELECT 'einheiten_solar' AS dataset, einheit_mastr_nummer,
         unnest(['bruttoleistung_raw', 'nettonennleistung_raw', 'zugeordnetewirkleistungwechselrichter_raw']) AS column_name,
         unnest([bruttoleistung_raw, nettonennleistung_raw, zugeordnetewirkleistungwechselrichter_raw]) AS raw_value
  FROM cur_einheiten_solar
  UNION ALL
  SELECT 'einheiten_stromspeicher', einheit_mastr_nummer,
         unnest(['bruttoleistung_raw', 'nettonennleistung_raw', 'zugeordnetewirkleistungwechselrichter_raw']),
         unnest([bruttoleistung_raw, nettonennleistung_raw, zugeordnetewirkleistungwechselrichter_raw])
  FROM cur_einheiten_stromspeicher
)
SELECT dataset, einheit_mastr_nummer, column_name, raw_value FROM cells
WHERE raw_value IS NOT NULL AND NOT regexp_full_match(raw_value, '[0-9]+(\.[0-9]+)?')
