-- Running total per image after each record, in timestamp, partition, offset order.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM image_events
)
SELECT "partition", "offset", "value" AS image,
       count(*) OVER (PARTITION BY "value" ORDER BY "timestamp", "partition", "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM recs WHERE "value" IS NOT NULL
