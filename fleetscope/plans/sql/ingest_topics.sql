-- One envelope row per distinct record of the five dumps.
SELECT DISTINCT * FROM (
  SELECT * FROM container_snapshots UNION ALL SELECT * FROM network_snapshots UNION ALL
  SELECT * FROM volume_snapshots UNION ALL SELECT * FROM container_records UNION ALL SELECT * FROM image_events)
