-- Containers per state of their latest observation.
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
, rows AS (
  SELECT CASE WHEN json_type(e, '$.state') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.state') END AS state,
         row_number() OVER (PARTITION BY "key", CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END
                            ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
  FROM obs WHERE "key" IS NOT NULL AND CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END IS NOT NULL
)
SELECT state, count(*) AS containers FROM rows WHERE rn = 1 GROUP BY state
