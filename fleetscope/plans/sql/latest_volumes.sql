-- Latest volume object per (snapshot key, volume name).
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM volume_snapshots
), arr AS (
  SELECT * FROM recs WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY'
), el AS (
  SELECT topic, "partition", "offset", "timestamp", "key",
         unnest(json_extract("value", '$[*]')) AS e,
         unnest(range(json_array_length("value")::BIGINT))::INTEGER AS pos
  FROM arr
), obs AS (SELECT * FROM el WHERE json_type(e) = 'OBJECT')
, rows AS (
  SELECT "key", CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name, CASE WHEN json_type(e, '$.driver') = 'VARCHAR' THEN json_extract_string(e, '$.driver') END AS driver, CASE WHEN json_type(e, '$.mountpoint') = 'VARCHAR' THEN json_extract_string(e, '$.mountpoint') END AS mountpoint,
         "timestamp" AS observed_at,
         row_number() OVER (PARTITION BY "key", CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END
                            ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
  FROM obs WHERE "key" IS NOT NULL AND CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END IS NOT NULL
)
SELECT "key", name, driver, mountpoint, observed_at FROM rows WHERE rn = 1
