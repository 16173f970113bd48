-- Records per distinct non-null image value, as (image, 8-byte big-endian count).
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM image_events
), c AS (SELECT "value" AS image, count(*) AS n FROM recs WHERE "value" IS NOT NULL GROUP BY "value")
SELECT image AS "key", from_hex(lpad(hex(n), 16, '0')) AS "value" FROM c
