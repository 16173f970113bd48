-- Latest observation per (host, network id) by timestamp, partition, offset, pos.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM network_snapshots
), arr AS (
  SELECT * FROM recs WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY'
), el AS (
  SELECT topic, "partition", "offset", "timestamp", "key",
         unnest(json_extract("value", '$[*]')) AS e,
         unnest(range(json_array_length("value")::BIGINT))::INTEGER AS pos
  FROM arr
), obs AS (SELECT * FROM el WHERE json_type(e) = 'OBJECT')
, rows AS (
  SELECT "key" AS macaddress, CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END AS id, CASE WHEN json_type(e, '$.name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.name') END AS name, CASE WHEN json_type(e, '$.driver') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.driver') END AS driver,
         CASE WHEN json_type(e, '$.scope') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.scope') END AS scope, CASE WHEN json_type(e, '$.internal') = 'BOOLEAN' THEN json_extract(e, '$.internal')::BOOLEAN END AS internal, CASE WHEN json_type(e, '$.attachable') = 'BOOLEAN' THEN json_extract(e, '$.attachable')::BOOLEAN END AS attachable,
         CASE WHEN json_type(e, '$.containers') = 'OBJECT' THEN len(json_keys(e, '$.containers'))::INTEGER END AS attached, "timestamp" AS observed_at,
         row_number() OVER (PARTITION BY "key", CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END
                            ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
  FROM obs WHERE "key" IS NOT NULL AND CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END IS NOT NULL
)
SELECT macaddress, id, name, driver, scope, internal, attachable, attached, observed_at FROM rows WHERE rn = 1
