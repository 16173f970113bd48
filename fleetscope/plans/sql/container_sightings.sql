-- First and last sighting, observations and snapshots per (host, container id).
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM container_snapshots
), arr AS (
  SELECT * FROM recs WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY'
), el AS (
  SELECT topic, "partition", "offset", "timestamp", "key",
         unnest(json_extract("value", '$[*]')) AS e,
         unnest(range(json_array_length("value")::BIGINT))::INTEGER AS pos
  FROM arr
), obs AS (SELECT * FROM el WHERE json_type(e) = 'OBJECT')
SELECT macaddress, id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) AS observations, count(DISTINCT ("partition", "offset")) AS snapshots
FROM (SELECT "partition", "offset", "timestamp", "key" AS macaddress, CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END AS id FROM obs)
WHERE macaddress IS NOT NULL AND id IS NOT NULL GROUP BY macaddress, id
