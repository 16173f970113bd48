-- Image name counts over container records that are one JSON object.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM container_records
), obs AS (
  SELECT *, "value"::JSON AS e FROM recs WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'OBJECT'
)
SELECT image, count(*) AS count FROM (SELECT CASE WHEN json_type(e, '$.image') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.image') END AS image FROM obs) WHERE image IS NOT NULL GROUP BY image
