-- Composite keys split at their last underscore.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM image_events
)
SELECT "partition", "offset",
       CASE WHEN "key" LIKE '%\_%' ESCAPE '\' THEN regexp_extract("key", '^(.*)_[^_]*$', 1, 's') ELSE "key" END AS macaddress,
       CASE WHEN "key" LIKE '%\_%' ESCAPE '\' THEN regexp_extract("key", '_([^_]*)$', 1) END AS container_id,
       "value" AS image
FROM recs
