SELECT 'raw_sites' AS table_name, 'updated_at' AS mark_column, coalesce(max(CAST(updated_at AS TIMESTAMP)), TIMESTAMP '1900-01-01') AS mark FROM raw_sites
UNION ALL
SELECT 'raw_devices' AS table_name, 'updated_at' AS mark_column, coalesce(max(CAST(updated_at AS TIMESTAMP)), TIMESTAMP '1900-01-01') AS mark FROM raw_devices
UNION ALL
SELECT 'raw_sensor_data' AS table_name, 'reception_time' AS mark_column, coalesce(max(CAST(reception_time AS TIMESTAMP)), TIMESTAMP '1900-01-01') AS mark FROM raw_sensor_data
UNION ALL
SELECT 'raw_device_heartbeats' AS table_name, 'reception_time' AS mark_column, coalesce(max(CAST(reception_time AS TIMESTAMP)), TIMESTAMP '1900-01-01') AS mark FROM raw_device_heartbeats
