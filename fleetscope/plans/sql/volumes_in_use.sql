-- Volumes of each host's latest volume snapshot, with the number of current containers mounting them by name.
WITH v_recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM volume_snapshots
), v_arr AS (
  SELECT * FROM v_recs WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY'
), v_obs AS (
  SELECT * FROM (SELECT topic, "partition", "offset", "timestamp", "key",
         unnest(json_extract("value", '$[*]')) AS e,
         unnest(range(json_array_length("value")::BIGINT))::INTEGER AS pos FROM v_arr)
  WHERE json_type(e) = 'OBJECT'
), c_recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM container_snapshots
), c_arr AS (
  SELECT * FROM c_recs WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY'
), c_obs AS (
  SELECT * FROM (SELECT topic, "partition", "offset", "timestamp", "key",
         unnest(json_extract("value", '$[*]')) AS e,
         unnest(range(json_array_length("value")::BIGINT))::INTEGER AS pos FROM c_arr)
  WHERE json_type(e) = 'OBJECT'
), v AS (
  SELECT o.* FROM v_obs o JOIN (
    SELECT topic, "partition", "offset" FROM (
      SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
      FROM v_arr WHERE "key" IS NOT NULL) WHERE rn = 1) l USING (topic, "partition", "offset")
), c AS (
  SELECT o.* FROM c_obs o JOIN (
    SELECT topic, "partition", "offset" FROM (
      SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
      FROM c_arr WHERE "key" IS NOT NULL) WHERE rn = 1) l USING (topic, "partition", "offset")
),
vols AS (SELECT DISTINCT "key" AS macaddress, CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name, CASE WHEN json_type(e, '$.driver') = 'VARCHAR' THEN json_extract_string(e, '$.driver') END AS driver FROM v),
m AS (
  SELECT "key", e, pos, unnest(json_extract(e, '$.mounts[*]')) AS m FROM c WHERE json_type(e, '$.mounts') = 'ARRAY'
), used AS (
  SELECT macaddress, name, count(*) AS mounted_by FROM (
    SELECT DISTINCT "key" AS macaddress, CASE WHEN json_type(m, '$.name') = 'VARCHAR' THEN json_extract_string(m, '$.name') END AS name, coalesce(CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END, 'at ' || pos) AS container
    FROM m WHERE json_type(m) = 'OBJECT')
  WHERE name IS NOT NULL GROUP BY 1, 2
)
SELECT v.macaddress, v.name, v.driver, CASE WHEN v.macaddress IN (SELECT "key" FROM c_arr WHERE "key" IS NOT NULL) THEN coalesce(u.mounted_by, 0) END::BIGINT AS mounted_by
FROM vols v LEFT JOIN used u USING (macaddress, name) WHERE v.name IS NOT NULL
