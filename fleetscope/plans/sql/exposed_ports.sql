-- Containers and bindings per host, public port and protocol in each host's latest snapshot.
WITH c_recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM container_snapshots
), c_arr AS (
  SELECT * FROM c_recs WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY'
), c_obs AS (
  SELECT * FROM (SELECT topic, "partition", "offset", "timestamp", "key",
         unnest(json_extract("value", '$[*]')) AS e,
         unnest(range(json_array_length("value")::BIGINT))::INTEGER AS pos FROM c_arr)
  WHERE json_type(e) = 'OBJECT'
), c AS (
  SELECT o.* FROM c_obs o JOIN (
    SELECT topic, "partition", "offset" FROM (
      SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
      FROM c_arr WHERE "key" IS NOT NULL) WHERE rn = 1) l USING (topic, "partition", "offset")
),
p AS (
  SELECT *, unnest(json_extract(e, '$.ports[*]')) AS p,
         unnest(range(json_array_length(e, '$.ports')::BIGINT))::INTEGER AS port_pos
  FROM c WHERE json_type(e, '$.ports') = 'ARRAY'
), rows AS (
  SELECT DISTINCT "key" AS macaddress,
         TRY_CAST(CASE WHEN json_type(p, '$.publicPort') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(p, '$.publicPort') END AS DOUBLE) AS public_port,
         TRY_CAST(CASE WHEN json_type(p, '$.privatePort') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(p, '$.privatePort') END AS DOUBLE) AS private_port,
         CASE WHEN json_type(p, '$.ip') = 'VARCHAR' THEN json_extract_string(p, '$.ip') END AS ip,
         CASE WHEN json_type(p, '$.type') = 'VARCHAR' THEN json_extract_string(p, '$.type') END AS type,
         coalesce(CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END, 'at ' || pos) AS container
  FROM p WHERE json_type(p) = 'OBJECT'
)
SELECT macaddress, public_port, type, count(DISTINCT container) AS containers, count(*) AS bindings
FROM rows WHERE public_port IS NOT NULL GROUP BY 1, 2, 3
