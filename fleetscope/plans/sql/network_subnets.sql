-- One row per object element of each network's ipam.config array.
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
, c AS (
  SELECT *, unnest(json_extract(e, '$.ipam.config[*]')) AS c,
         unnest(range(json_array_length(e, '$.ipam.config')::BIGINT))::INTEGER AS config_pos
  FROM obs WHERE json_type(e, '$.ipam.config') = 'ARRAY'
)
SELECT "partition", "offset", pos, config_pos, "key" AS macaddress,
       CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END AS network_id, CASE WHEN json_type(e, '$.name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.name') END AS network_name,
       CASE WHEN json_type(c, '$.subnet') = 'VARCHAR' THEN json_extract_string(c, '$.subnet') END AS subnet, CASE WHEN json_type(c, '$.gateway') = 'VARCHAR' THEN json_extract_string(c, '$.gateway') END AS gateway
FROM c WHERE json_type(c) = 'OBJECT'
