-- Snapshot values that are not a JSON array, and array elements that are not objects.
SELECT topic, "partition", "offset", NULL::INTEGER AS pos, 'value' AS kind FROM (SELECT DISTINCT * FROM container_snapshots)
  WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT topic, "partition", "offset", pos, 'element' AS kind FROM (
  SELECT topic, "partition", "offset", unnest(json_extract("value", '$[*]')) AS e,
         unnest(range(json_array_length("value")::BIGINT))::INTEGER AS pos
  FROM (SELECT DISTINCT * FROM container_snapshots) WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY')
  WHERE json_type(e) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT topic, "partition", "offset", NULL::INTEGER AS pos, 'value' AS kind FROM (SELECT DISTINCT * FROM network_snapshots)
  WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT topic, "partition", "offset", pos, 'element' AS kind FROM (
  SELECT topic, "partition", "offset", unnest(json_extract("value", '$[*]')) AS e,
         unnest(range(json_array_length("value")::BIGINT))::INTEGER AS pos
  FROM (SELECT DISTINCT * FROM network_snapshots) WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY')
  WHERE json_type(e) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT topic, "partition", "offset", NULL::INTEGER AS pos, 'value' AS kind FROM (SELECT DISTINCT * FROM volume_snapshots)
  WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT topic, "partition", "offset", pos, 'element' AS kind FROM (
  SELECT topic, "partition", "offset", unnest(json_extract("value", '$[*]')) AS e,
         unnest(range(json_array_length("value")::BIGINT))::INTEGER AS pos
  FROM (SELECT DISTINCT * FROM volume_snapshots) WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY')
  WHERE json_type(e) IS DISTINCT FROM 'OBJECT'
