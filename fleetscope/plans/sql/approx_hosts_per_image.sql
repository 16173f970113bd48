-- Exact distinct hosts per image value; the estimate must stay close to it.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM image_events
)
SELECT "value" AS image,
       count(DISTINCT CASE WHEN strpos("key", '_') = 0 THEN "key"
                           ELSE substr("key", 1, length("key") - strpos(reverse("key"), '_')) END) AS hosts
FROM recs WHERE "key" IS NOT NULL AND "value" IS NOT NULL GROUP BY "value"
