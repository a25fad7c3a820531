WITH units AS (
  SELECT 'einheiten_solar' AS dataset, postleitzahl, inbetriebnahmedatum, bruttoleistung_raw FROM cur_einheiten_solar
  UNION ALL
  SELECT 'einheiten_stromspeicher', postleitzahl, inbetriebnahmedatum, bruttoleistung_raw FROM cur_einheiten_stromspeicher
),
placed AS (
  SELECT dataset,
         CASE WHEN regexp_full_match(postleitzahl, '[0-9]{5}') THEN postleitzahl[1:2] END AS region,
         CASE WHEN regexp_full_match(inbetriebnahmedatum, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN year(TRY_CAST(inbetriebnahmedatum AS DATE)) END::INT AS year,
         CASE WHEN regexp_full_match(bruttoleistung_raw, '[0-9]+(\.[0-9]+)?')
              THEN coalesce(TRY_CAST(bruttoleistung_raw AS DECIMAL(38, 3)), 0) ELSE 0 END AS power
  FROM units
)
SELECT dataset, region, year, count(*) AS units, sum(power)::DECIMAL(38, 3) AS power,
       (sum(count(*)) OVER years)::BIGINT AS units_total, (sum(sum(power)) OVER years)::DECIMAL(38, 3) AS power_total
FROM placed
GROUP BY dataset, region, year
WINDOW years AS (PARTITION BY dataset, region ORDER BY year NULLS FIRST)
