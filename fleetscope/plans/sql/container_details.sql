-- One row per JSON-object element of each container snapshot array.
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
SELECT "partition", "offset", pos, "key" AS macaddress,
       CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END AS id,
       CASE WHEN json_type(e, '$.image') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.image') END AS image,
       CASE WHEN json_type(e, '$.imageId') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.imageId') END AS image_id,
       CASE WHEN json_type(e, '$.state') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.state') END AS state,
       CASE WHEN json_type(e, '$.created') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(e, '$.created')::DOUBLE END AS created
FROM obs
