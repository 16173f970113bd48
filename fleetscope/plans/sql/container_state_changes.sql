-- State changes and exited-to-running restarts between consecutive observations of each container.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM container_snapshots
), arr AS (
  SELECT * FROM recs WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'ARRAY'
), el AS (
  SELECT topic, "partition", "offset", "timestamp", "key",
         unnest(json_extract("value", '$[*]')) AS e,
         unnest(range(json_array_length("value")::BIGINT))::INTEGER AS pos
  FROM arr
), obs AS (
  SELECT "key" AS macaddress,
         CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END AS id,
         CASE WHEN json_type(e, '$.state') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.state') END AS state,
         "timestamp", "partition", "offset", pos
  FROM el WHERE json_type(e) = 'OBJECT'
), seq AS (
  SELECT *, lag(state) OVER w AS prev_state, row_number() OVER w AS rn
  FROM obs WHERE macaddress IS NOT NULL AND id IS NOT NULL
  WINDOW w AS (PARTITION BY macaddress, id ORDER BY "timestamp", "partition", "offset", pos)
)
SELECT macaddress, id, count(*) AS observations,
       sum(CASE WHEN rn > 1 AND state IS DISTINCT FROM prev_state THEN 1 ELSE 0 END)::BIGINT AS state_changes,
       sum(CASE WHEN prev_state = 'exited' AND state = 'running' THEN 1 ELSE 0 END)::BIGINT AS restarts,
       arg_max(state, ("timestamp", "partition", "offset", pos)) AS last_state
FROM seq GROUP BY macaddress, id
