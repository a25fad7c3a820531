-- Distinct absolute .zip links per page (any letter case), with the export date in their name.
WITH m AS (
  SELECT page_id, unnest(regexp_extract_all(html, '(?i)https?://[^\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"'']+\.zip')) AS url
  FROM export_pages
)
SELECT page_id, url, nullif(regexp_extract(url, 'Gesamtdatenexport_([0-9]{8})_', 1), '') AS export_date
FROM m GROUP BY page_id, url
