-- (record key, image id) per container record that is one JSON object.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM container_records
), obs AS (
  SELECT *, "value"::JSON AS e FROM recs WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'OBJECT'
)
SELECT "partition", "offset", "key", CASE WHEN json_type(e, '$.imageId') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.imageId') END AS image_id FROM obs
