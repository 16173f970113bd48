-- One row per object element of each container's mounts, with the md5-derived uid.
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
, m AS (
  SELECT *, unnest(json_extract(e, '$.mounts[*]')) AS m,
         unnest(range(json_array_length(e, '$.mounts')::BIGINT))::INTEGER AS mount_pos
  FROM obs WHERE json_type(e, '$.mounts') = 'ARRAY'
)
SELECT "partition", "offset", pos, mount_pos, "key" AS macaddress, CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END AS container_id,
       CASE WHEN json_type(m, '$.source') = 'VARCHAR' THEN json_extract_string(m, '$.source') END AS source, CASE WHEN json_type(m, '$.destination') = 'VARCHAR' THEN json_extract_string(m, '$.destination') END AS destination, CASE WHEN json_type(m, '$.name') = 'VARCHAR' THEN json_extract_string(m, '$.name') END AS name,
       CASE WHEN json_type(m, '$.driver') = 'VARCHAR' THEN json_extract_string(m, '$.driver') END AS driver, CASE WHEN json_type(m, '$.mode') = 'VARCHAR' THEN json_extract_string(m, '$.mode') END AS mode, CASE WHEN json_type(m, '$.rw') = 'BOOLEAN' THEN json_extract(m, '$.rw')::BOOLEAN END AS rw,
       CASE WHEN json_type(m, '$.propagation') = 'VARCHAR' THEN json_extract_string(m, '$.propagation') END AS propagation, lower(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)) AS uid
FROM (SELECT *, md5(concat_ws(':', topic, "partition", "offset", pos, mount_pos)) AS h FROM m)
WHERE json_type(m) = 'OBJECT'
