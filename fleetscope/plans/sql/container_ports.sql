-- One row per object element of each container's ports.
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
, p AS (
  SELECT *, unnest(json_extract(e, '$.ports[*]')) AS p,
         unnest(range(json_array_length(e, '$.ports')::BIGINT))::INTEGER AS port_pos
  FROM obs WHERE json_type(e, '$.ports') = 'ARRAY'
)
SELECT "partition", "offset", pos, port_pos, "key" AS macaddress, CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END AS container_id,
       CASE WHEN json_type(p, '$.ip') = 'VARCHAR' THEN json_extract_string(p, '$.ip') END AS ip, CASE WHEN json_type(p, '$.privatePort') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(p, '$.privatePort')::DOUBLE END AS private_port, CASE WHEN json_type(p, '$.publicPort') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(p, '$.publicPort')::DOUBLE END AS public_port,
       CASE WHEN json_type(p, '$.type') = 'VARCHAR' THEN json_extract_string(p, '$.type') END AS type
FROM p WHERE json_type(p) = 'OBJECT'
