-- Mounts of the containers in each host's latest valid snapshot.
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
, cur AS (SELECT o.* FROM obs o JOIN latest l USING (topic, "partition", "offset"))
, m AS (
  SELECT "key", pos, e, unnest(json_extract(e, '$.mounts[*]')) AS m,
         unnest(range(json_array_length(e, '$.mounts')::BIGINT))::INTEGER AS mount_pos
  FROM cur WHERE json_type(e, '$.mounts') = 'ARRAY'
)
SELECT "key" AS macaddress, pos, mount_pos, CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END AS container_id,
       CASE WHEN json_type(m, '$.source') = 'VARCHAR' THEN json_extract_string(m, '$.source') END AS source, CASE WHEN json_type(m, '$.destination') = 'VARCHAR' THEN json_extract_string(m, '$.destination') END AS destination,
       CASE WHEN json_type(m, '$.name') = 'VARCHAR' THEN json_extract_string(m, '$.name') END AS name, CASE WHEN json_type(m, '$.rw') = 'BOOLEAN' THEN json_extract(m, '$.rw')::BOOLEAN END AS rw
FROM m WHERE json_type(m) = 'OBJECT'
