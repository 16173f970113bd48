-- Records per distinct non-null image value.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM image_events
)
SELECT "value" AS image, count(*) AS count FROM recs WHERE "value" IS NOT NULL GROUP BY "value"
