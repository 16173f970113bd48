-- Entities listed in each host's latest valid container, network and volume snapshots.
WITH c AS (
  SELECT "key", len(list_filter(json_extract("value", '$[*]'), lambda x: json_type(x) = 'OBJECT'))::INTEGER AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM (SELECT DISTINCT * FROM container_snapshots)
    WHERE "key" IS NOT NULL AND (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY')
  WHERE rn = 1), n AS (
  SELECT "key", len(list_filter(json_extract("value", '$[*]'), lambda x: json_type(x) = 'OBJECT'))::INTEGER AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM (SELECT DISTINCT * FROM network_snapshots)
    WHERE "key" IS NOT NULL AND (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY')
  WHERE rn = 1), v AS (
  SELECT "key", len(list_filter(json_extract("value", '$[*]'), lambda x: json_type(x) = 'OBJECT'))::INTEGER AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM (SELECT DISTINCT * FROM volume_snapshots)
    WHERE "key" IS NOT NULL AND (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY')
  WHERE rn = 1),
keys AS (SELECT "key" FROM c UNION SELECT "key" FROM n UNION SELECT "key" FROM v)
SELECT k."key" AS macaddress, c.n AS containers, n.n AS networks, v.n AS volumes
FROM keys k LEFT JOIN c USING ("key") LEFT JOIN n USING ("key") LEFT JOIN v USING ("key")
