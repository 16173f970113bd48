-- Typed container records with the top-level fields that do not fit their declared type.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM container_records
), obs AS (
  SELECT *, "value"::JSON AS e FROM recs WHERE (CASE WHEN json_valid("value") THEN json_type("value") END) = 'OBJECT'
)
, f AS (
  SELECT "partition", "offset", e,
         CASE WHEN json_type(e, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e, '$.id') END AS id, CASE WHEN json_type(e, '$.created') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(e, '$.created')::DOUBLE END AS created,
         CASE WHEN json_type(e, '$.ports') = 'ARRAY' THEN json_array_length(e, '$.ports')::INTEGER END AS port_count,
         CASE WHEN json_type(e, '$.mounts') = 'ARRAY' THEN json_array_length(e, '$.mounts')::INTEGER END AS mount_count,
         coalesce(json_type(e, '$.created'), 'NULL') AS t_created,
         coalesce(json_type(e, '$.names'), 'NULL') AS t_names,
         coalesce(json_type(e, '$.ports'), 'NULL') AS t_ports,
         coalesce(json_type(e, '$.mounts'), 'NULL') AS t_mounts,
         coalesce(json_type(e, '$.labels'), 'NULL') AS t_labels,
         coalesce(json_type(e, '$.hostConfig'), 'NULL') AS t_hostConfig,
         coalesce(json_type(e, '$.networkSettings'), 'NULL') AS t_networkSettings
  FROM obs
), bad_port AS (
  SELECT "partition", "offset", bool_or(
           coalesce(json_type(p, '$.privatePort'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
        OR coalesce(json_type(p, '$.publicPort'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS bad
  FROM (SELECT "partition", "offset", unnest(json_extract(e, '$.ports[*]')) AS p FROM f WHERE t_ports = 'ARRAY')
  GROUP BY "partition", "offset"
)
SELECT f."partition", f."offset", id, created, port_count, mount_count,
       list_sort(list_filter([
         CASE WHEN t_created NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'created' END,
         CASE WHEN t_names NOT IN ('NULL', 'ARRAY') THEN 'names' END,
         CASE WHEN t_ports NOT IN ('NULL', 'ARRAY') OR coalesce(b.bad, false) THEN 'ports' END,
         CASE WHEN t_mounts NOT IN ('NULL', 'ARRAY') THEN 'mounts' END,
         CASE WHEN t_labels NOT IN ('NULL', 'OBJECT') THEN 'labels' END,
         CASE WHEN t_hostConfig NOT IN ('NULL', 'OBJECT') THEN 'hostConfig' END,
         CASE WHEN t_networkSettings NOT IN ('NULL', 'OBJECT') THEN 'networkSettings' END
       ], lambda x: x IS NOT NULL)) AS bad_fields
FROM f LEFT JOIN bad_port b USING ("partition", "offset")
