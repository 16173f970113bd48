-- One row per entry of each container's labels object.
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
, l AS (
  SELECT *, unnest(json_keys(e, '$.labels')) AS label
  FROM obs WHERE json_type(e, '$.labels') = 'OBJECT'
)
SELECT "partition", "offset", pos, label, "key" AS macaddress, CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END AS container_id,
       CASE WHEN json_type(x, '$') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(x, '$') END AS label_value
FROM (SELECT *, json_extract(json_extract(e, '$.labels'), '$."' || label || '"') AS x FROM l)
