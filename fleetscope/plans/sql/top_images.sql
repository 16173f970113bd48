-- The ten most observed image values, ties by image ascending.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM image_events
)
, c AS (SELECT "value" AS image, count(*) AS count FROM recs WHERE "value" IS NOT NULL GROUP BY "value")
SELECT (row_number() OVER (ORDER BY count DESC, image::BLOB ASC))::INTEGER AS rank, image, count
FROM c ORDER BY count DESC, image::BLOB ASC LIMIT 10
