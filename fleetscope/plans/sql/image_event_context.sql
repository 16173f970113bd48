-- Every image observation with its container's entry in the host's snapshot of that time.
WITH events AS (
  SELECT DISTINCT "partition", "offset", "timestamp", "value" AS image,
         CASE WHEN contains("key", '_') THEN regexp_replace("key", '_[^_]*$', '') ELSE "key" END AS macaddress,
         CASE WHEN contains("key", '_') THEN regexp_extract("key", '_([^_]*)$', 1) END AS container_id
  FROM image_events
), snaps AS (
  SELECT DISTINCT "partition" AS p, "offset" AS o, "timestamp" AS snapshot_ts, "key" AS host, "value" FROM container_snapshots
  WHERE "key" IS NOT NULL AND (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY'
), placed AS (
  SELECT * EXCLUDE ("value") FROM events LEFT JOIN snaps ON host = macaddress AND snapshot_ts <= "timestamp"
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY snapshot_ts DESC NULLS LAST, p DESC, o DESC) = 1
), el AS (
  SELECT p, o, unnest(json_extract("value", '$[*]')) AS e, unnest(range(json_array_length("value")::BIGINT)) AS pos FROM snaps
), listed AS (
  SELECT p, o, pos, CASE WHEN json_type(e, '$.id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.id') END AS container_id,
         CASE WHEN json_type(e, '$.image') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.image') END AS snapshot_image,
         CASE WHEN json_type(e, '$.state') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.state') END AS state
  FROM el WHERE json_type(e) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY p, o, container_id ORDER BY pos DESC) = 1
)
SELECT "partition", "offset", macaddress, container_id, image, snapshot_ts,
       CASE WHEN snapshot_ts IS NOT NULL THEN pos IS NOT NULL END AS listed, snapshot_image, state
FROM placed LEFT JOIN listed USING (p, o, container_id)
