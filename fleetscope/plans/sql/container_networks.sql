-- One row per object-valued entry of each container's networkSettings.networks.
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
, n AS (
  SELECT *, unnest(json_keys(e, '$.networkSettings.networks')) AS network
  FROM obs WHERE json_type(e, '$.networkSettings.networks') = 'OBJECT'
)
SELECT "partition", "offset", pos, network, "key" AS macaddress, CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END AS container_id,
       CASE WHEN json_type(x, '$.networkID') = 'VARCHAR' THEN json_extract_string(x, '$.networkID') END AS network_id, CASE WHEN json_type(x, '$.endpointId') = 'VARCHAR' THEN json_extract_string(x, '$.endpointId') END AS endpoint_id,
       CASE WHEN json_type(x, '$.ipAddress') = 'VARCHAR' THEN json_extract_string(x, '$.ipAddress') END AS ip_address, CASE WHEN json_type(x, '$.gateway') = 'VARCHAR' THEN json_extract_string(x, '$.gateway') END AS gateway,
       CASE WHEN json_type(x, '$.macAddress') = 'VARCHAR' THEN json_extract_string(x, '$.macAddress') END AS mac_address, CASE WHEN json_type(x, '$.ipPrefixLen') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(x, '$.ipPrefixLen')::DOUBLE END AS ip_prefix_len
FROM (SELECT *, json_extract(json_extract(e, '$.networkSettings.networks'), '$."' || network || '"') AS x FROM n)
WHERE json_type(x) = 'OBJECT'
