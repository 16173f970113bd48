-- Hosts, containers, running containers and their images at the end of every day.
WITH snaps AS (
  SELECT DISTINCT "partition", "offset", "timestamp", "key", "value" FROM container_snapshots
  WHERE "key" IS NOT NULL AND (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY'
), days AS (
  SELECT unnest(generate_series(min("timestamp")::DATE, max("timestamp")::DATE, INTERVAL 1 DAY))::DATE AS day FROM snaps
), applying AS (
  SELECT day, "key", "value" FROM days JOIN snaps ON "timestamp"::DATE <= day
  QUALIFY row_number() OVER (PARTITION BY day, "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
), el AS (
  SELECT day, unnest(json_extract("value", '$[*]')) AS e FROM applying
), listed AS (
  SELECT day, json_type(e, '$.state') = 'VARCHAR' AND json_extract_string(e, '$.state') = 'running' AS runs,
         CASE WHEN json_type(e, '$.image') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.image') END AS image
  FROM el WHERE json_type(e) = 'OBJECT'
), sizes AS (
  SELECT day, count(*) AS containers, count(*) FILTER (runs) AS running, count(DISTINCT image) FILTER (runs) AS images
  FROM listed GROUP BY day
)
SELECT day, count(*) AS hosts, coalesce(any_value(containers), 0) AS containers,
       coalesce(any_value(running), 0) AS running, coalesce(any_value(images), 0) AS images
FROM applying LEFT JOIN sizes USING (day) GROUP BY day
