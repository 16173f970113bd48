-- Containers seen in some valid snapshot of their host but absent from its latest one.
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
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM arr WHERE "key" IS NOT NULL) WHERE rn = 1
)
, seen AS (
  SELECT "key" AS macaddress, CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END AS id, max("timestamp") AS last_seen
  FROM obs WHERE "key" IS NOT NULL AND CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END IS NOT NULL GROUP BY 1, 2
), cur AS (
  SELECT DISTINCT o."key" AS macaddress, CASE WHEN json_type(o.e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(o.e, '$.id') END AS id
  FROM obs o JOIN latest l USING (topic, "partition", "offset")
)
SELECT s.macaddress, s.id, s.last_seen, l."timestamp" AS latest_snapshot
FROM seen s JOIN latest l ON l."key" = s.macaddress
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.macaddress = s.macaddress AND c.id = s.id)
