-- (host_id wire key, image name) per container record that is one JSON object.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM container_records
), obs AS (
  SELECT *, "value"::JSON AS e FROM recs WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'OBJECT'
)
SELECT "partition", "offset",
       coalesce("key", 'null') || '_' || coalesce(json_extract_string(e, '$.id'), 'null') AS key_id,
       CASE WHEN json_type(e, '$.image') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.image') END AS image
FROM obs
