SELECT *, failures = 0 AS passed FROM (
SELECT 'raw_device_heartbeats' AS table_name, 'time' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE time IS NULL) AS BIGINT) AS failures FROM raw_device_heartbeats
UNION ALL
SELECT 'raw_device_heartbeats' AS table_name, 'device_mac_addr' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE device_mac_addr IS NULL) AS BIGINT) AS failures FROM raw_device_heartbeats
UNION ALL
SELECT 'raw_device_heartbeats' AS table_name, 'rssi' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE rssi IS NULL) AS BIGINT) AS failures FROM raw_device_heartbeats
UNION ALL
SELECT 'raw_device_heartbeats' AS table_name, 'ntp_sync' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE ntp_sync IS NULL) AS BIGINT) AS failures FROM raw_device_heartbeats
UNION ALL
SELECT 'raw_device_heartbeats' AS table_name, 'reception_time' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE reception_time IS NULL) AS BIGINT) AS failures FROM raw_device_heartbeats
UNION ALL
SELECT 'raw_devices' AS table_name, 'id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM raw_devices
UNION ALL
SELECT 'raw_devices' AS table_name, 'device_mac_addr' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE device_mac_addr IS NULL) AS BIGINT) AS failures FROM raw_devices
UNION ALL
SELECT 'raw_devices' AS table_name, 'site_ref' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE site_ref IS NULL) AS BIGINT) AS failures FROM raw_devices
UNION ALL
SELECT 'raw_devices' AS table_name, 'created_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS failures FROM raw_devices
UNION ALL
SELECT 'raw_devices' AS table_name, 'updated_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS failures FROM raw_devices
UNION ALL
SELECT 'raw_sensor_data' AS table_name, 'time' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE time IS NULL) AS BIGINT) AS failures FROM raw_sensor_data
UNION ALL
SELECT 'raw_sensor_data' AS table_name, 'device_mac_addr' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE device_mac_addr IS NULL) AS BIGINT) AS failures FROM raw_sensor_data
UNION ALL
SELECT 'raw_sensor_data' AS table_name, 'temperature' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE temperature IS NULL) AS BIGINT) AS failures FROM raw_sensor_data
UNION ALL
SELECT 'raw_sensor_data' AS table_name, 'humidity' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE humidity IS NULL) AS BIGINT) AS failures FROM raw_sensor_data
UNION ALL
SELECT 'raw_sensor_data' AS table_name, 'reception_time' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE reception_time IS NULL) AS BIGINT) AS failures FROM raw_sensor_data
UNION ALL
SELECT 'raw_sites' AS table_name, 'id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM raw_sites
UNION ALL
SELECT 'raw_sites' AS table_name, 'site_ref' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE site_ref IS NULL) AS BIGINT) AS failures FROM raw_sites
UNION ALL
SELECT 'raw_sites' AS table_name, 'site_name' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE site_name IS NULL) AS BIGINT) AS failures FROM raw_sites
UNION ALL
SELECT 'raw_sites' AS table_name, 'created_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS failures FROM raw_sites
UNION ALL
SELECT 'raw_sites' AS table_name, 'updated_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS failures FROM raw_sites
UNION ALL
SELECT 'raw_devices', 'id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT id FROM raw_devices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'raw_devices', 'device_mac_addr', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT device_mac_addr FROM raw_devices WHERE device_mac_addr IS NOT NULL GROUP BY device_mac_addr HAVING count(*) > 1)
UNION ALL
SELECT 'raw_sites', 'id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT id FROM raw_sites WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'raw_sites', 'site_ref', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT site_ref FROM raw_sites WHERE site_ref IS NOT NULL GROUP BY site_ref HAVING count(*) > 1)
)
