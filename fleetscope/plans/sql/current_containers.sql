-- Containers of each host's latest valid snapshot.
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
SELECT o."key" AS macaddress, o.pos, CASE WHEN json_type(o.e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(o.e, '$.id') END AS id, CASE WHEN json_type(o.e, '$.image') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(o.e, '$.image') END AS image,
       CASE WHEN json_type(o.e, '$.state') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(o.e, '$.state') END AS state, o."timestamp" AS observed_at
FROM obs o JOIN latest l USING (topic, "partition", "offset")
