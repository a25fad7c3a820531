-- Connected components of the meter-location graph: per meter, the smallest meter of its
-- component and the component's meter and non-empty location counts.
WITH RECURSIVE bridge AS (
  SELECT DISTINCT coalesce(lokation_mastr_nummer, '') AS sel, melo
  FROM cur_netzanschlusspunkte WHERE melo IS NOT NULL AND trim(melo, ' ') <> ''
), edges AS (
  SELECT DISTINCT a.melo AS src, b.melo AS dst
  FROM bridge a JOIN bridge b ON a.sel = b.sel AND a.sel <> ''
), reach(melo, other) AS (
  SELECT DISTINCT melo, melo FROM bridge
  UNION
  SELECT r.melo, e.dst FROM reach r JOIN edges e ON e.src = r.other
), comp AS (
  SELECT melo, min(other) AS cluster_id FROM reach GROUP BY melo
), sizes AS (
  SELECT cluster_id, count(*) AS cluster_meters FROM comp GROUP BY cluster_id
), locs AS (
  SELECT c.cluster_id, count(DISTINCT b.sel) AS cluster_locations
  FROM comp c JOIN bridge b ON b.melo = c.melo AND b.sel <> '' GROUP BY c.cluster_id
)
SELECT c.melo, c.cluster_id, s.cluster_meters::BIGINT AS cluster_meters,
       coalesce(l.cluster_locations, 0)::BIGINT AS cluster_locations
FROM comp c JOIN sizes s USING (cluster_id) LEFT JOIN locs l USING (cluster_id)
