-- Snapshots per host key, with unusable and empty ones, and first and last report.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM container_snapshots
), r AS (
  SELECT *, (CASE WHEN json_valid("value") THEN json_type("value") END) IS DISTINCT FROM 'ARRAY' AS bad FROM recs
)
SELECT "key", count(*) AS records, sum(bad::INT)::BIGINT AS bad,
       sum((NOT bad AND json_array_length(CASE WHEN NOT bad THEN "value" END) = 0)::INT)::BIGINT AS empty,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM r WHERE "key" IS NOT NULL GROUP BY "key"
