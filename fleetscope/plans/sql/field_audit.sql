-- Fields and JSON types of the top-level entities of each topic.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "value", true AS listed FROM container_snapshots
  UNION ALL SELECT DISTINCT topic, "partition", "offset", "timestamp", "value", true FROM network_snapshots
  UNION ALL SELECT DISTINCT topic, "partition", "offset", "timestamp", "value", true FROM volume_snapshots
  UNION ALL SELECT DISTINCT topic, "partition", "offset", "timestamp", "value", false FROM container_records
), valid AS (
  SELECT *, CASE WHEN json_valid("value") THEN json_type("value") END AS kind FROM recs
), el AS (
  SELECT topic, "timestamp", unnest(json_extract("value", '$[*]')) AS e FROM valid WHERE listed AND kind = 'ARRAY'
  UNION ALL SELECT topic, "timestamp", "value"::JSON FROM valid WHERE NOT listed AND kind = 'OBJECT'
), numbered AS (
  SELECT row_number() OVER () AS entity, topic, "timestamp", e FROM el WHERE json_type(e) = 'OBJECT'
), totals AS (
  SELECT topic, count(*) AS total FROM numbered GROUP BY topic
), fields AS (
  SELECT DISTINCT n.entity, n.topic, n."timestamp", j."key" AS field,
         CASE j."type" WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                       WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM numbered n, json_each(n.e) j
)
SELECT topic, field, json_type, count(*) AS entities, any_value(total) AS total,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM fields JOIN totals USING (topic)
GROUP BY topic, field, json_type
