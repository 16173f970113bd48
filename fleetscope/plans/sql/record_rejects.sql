-- Records that are not one JSON object, and mount elements that are not objects.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM container_records
), t AS (SELECT *, CASE WHEN json_valid("value") THEN json_type("value") END AS jt FROM recs),
m AS (
  SELECT "partition", "offset", unnest(json_extract("value", '$.mounts[*]')) AS m,
         unnest(range(json_array_length("value", '$.mounts')::BIGINT))::INTEGER AS mount_pos
  FROM t WHERE jt = 'OBJECT' AND json_type("value", '$.mounts') = 'ARRAY'
)
SELECT "partition", "offset", NULL::INTEGER AS mount_pos, 'value' AS kind FROM t WHERE jt IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT "partition", "offset", mount_pos, 'mount' AS kind FROM m WHERE json_type(m) IS DISTINCT FROM 'OBJECT'
