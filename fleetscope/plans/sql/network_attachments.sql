-- One row per object-valued entry of each network's containers object.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM network_snapshots
), arr AS (
  SELECT * FROM recs WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY'
), el AS (
  SELECT topic, "partition", "offset", "timestamp", "key",
         unnest(json_extract("value", '$[*]')) AS e,
         unnest(range(json_array_length("value")::BIGINT))::INTEGER AS pos
  FROM arr
), obs AS (SELECT * FROM el WHERE json_type(e) = 'OBJECT')
, c AS (
  SELECT *, unnest(json_keys(e, '$.containers')) AS container_id
  FROM obs WHERE json_type(e, '$.containers') = 'OBJECT'
)
SELECT "partition", "offset", pos, container_id, "key" AS macaddress,
       CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS network_id, CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS network_name,
       CASE WHEN json_type(x, '$.endpointId') = 'VARCHAR' THEN json_extract_string(x, '$.endpointId') END AS endpoint_id, CASE WHEN json_type(x, '$.macAddress') = 'VARCHAR' THEN json_extract_string(x, '$.macAddress') END AS mac_address,
       CASE WHEN json_type(x, '$.ipv4Address') = 'VARCHAR' THEN json_extract_string(x, '$.ipv4Address') END AS ipv4_address, CASE WHEN json_type(x, '$.ipv6Address') = 'VARCHAR' THEN json_extract_string(x, '$.ipv6Address') END AS ipv6_address
FROM (SELECT *, json_extract(json_extract(e, '$.containers'), '$."' || container_id || '"') AS x FROM c)
WHERE json_type(x) = 'OBJECT'
