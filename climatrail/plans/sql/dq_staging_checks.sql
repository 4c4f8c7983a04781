-- with: _warehouse
checks AS (
SELECT 'stg_sites' AS table_name, 'site_source_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_sites WHERE site_source_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sites' AS table_name, 'site_source_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT site_source_id FROM stg_sites WHERE site_source_id IS NOT NULL GROUP BY site_source_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sites' AS table_name, 'site_ref' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_sites WHERE site_ref IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sites' AS table_name, 'site_ref' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT site_ref FROM stg_sites WHERE site_ref IS NOT NULL GROUP BY site_ref HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sites' AS table_name, 'created_ts' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_sites WHERE created_ts IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sites' AS table_name, 'updated_ts' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_sites WHERE updated_ts IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_devices' AS table_name, 'device_source_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_devices WHERE device_source_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_devices' AS table_name, 'device_source_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT device_source_id FROM stg_devices WHERE device_source_id IS NOT NULL GROUP BY device_source_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_devices' AS table_name, 'device_mac_addr' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_devices WHERE device_mac_addr IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_devices' AS table_name, 'device_mac_addr' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT device_mac_addr FROM stg_devices WHERE device_mac_addr IS NOT NULL GROUP BY device_mac_addr HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_devices' AS table_name, 'device_mac_addr' AS column_name, 'mac_format' AS check_name, CAST((SELECT count(*) FROM stg_devices WHERE device_mac_addr IS NOT NULL AND NOT (length(device_mac_addr) = 17 AND regexp_full_match(device_mac_addr, '([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}'))) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_devices' AS table_name, 'site_ref' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_devices WHERE site_ref IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_devices' AS table_name, 'created_ts' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_devices WHERE created_ts IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_devices' AS table_name, 'updated_ts' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_devices WHERE updated_ts IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sensor_data' AS table_name, 'event_ts' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_sensor_data WHERE event_ts IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sensor_data' AS table_name, 'device_mac_addr' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_sensor_data WHERE device_mac_addr IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sensor_data' AS table_name, 'device_mac_addr' AS column_name, 'mac_format' AS check_name, CAST((SELECT count(*) FROM stg_sensor_data WHERE device_mac_addr IS NOT NULL AND NOT (length(device_mac_addr) = 17 AND regexp_full_match(device_mac_addr, '([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}'))) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sensor_data' AS table_name, 'temperature_celsius' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_sensor_data WHERE temperature_celsius IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sensor_data' AS table_name, 'temperature_celsius' AS column_name, 'range' AS check_name, CAST((SELECT count(*) FROM stg_sensor_data WHERE temperature_celsius IS NOT NULL AND NOT (temperature_celsius >= -50 AND temperature_celsius <= 80)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sensor_data' AS table_name, 'humidity_percentage' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_sensor_data WHERE humidity_percentage IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sensor_data' AS table_name, 'humidity_percentage' AS column_name, 'range' AS check_name, CAST((SELECT count(*) FROM stg_sensor_data WHERE humidity_percentage IS NOT NULL AND NOT (humidity_percentage >= 0 AND humidity_percentage <= 100)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sensor_data' AS table_name, 'reception_ts' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_sensor_data WHERE reception_ts IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_device_heartbeats' AS table_name, 'event_ts' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_device_heartbeats WHERE event_ts IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_device_heartbeats' AS table_name, 'device_mac_addr' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_device_heartbeats WHERE device_mac_addr IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_device_heartbeats' AS table_name, 'device_mac_addr' AS column_name, 'mac_format' AS check_name, CAST((SELECT count(*) FROM stg_device_heartbeats WHERE device_mac_addr IS NOT NULL AND NOT (length(device_mac_addr) = 17 AND regexp_full_match(device_mac_addr, '([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}'))) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_device_heartbeats' AS table_name, 'rssi_dbm' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_device_heartbeats WHERE rssi_dbm IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_device_heartbeats' AS table_name, 'rssi_dbm' AS column_name, 'range' AS check_name, CAST((SELECT count(*) FROM stg_device_heartbeats WHERE rssi_dbm IS NOT NULL AND NOT (rssi_dbm >= -120 AND rssi_dbm <= 0)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_device_heartbeats' AS table_name, 'free_heap_bytes' AS column_name, 'range' AS check_name, CAST((SELECT count(*) FROM stg_device_heartbeats WHERE free_heap_bytes IS NOT NULL AND NOT (free_heap_bytes >= 0 AND free_heap_bytes <= 1000000)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_device_heartbeats' AS table_name, 'uptime_secs' AS column_name, 'range' AS check_name, CAST((SELECT count(*) FROM stg_device_heartbeats WHERE uptime_secs IS NOT NULL AND NOT (uptime_secs >= 0)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_device_heartbeats' AS table_name, 'min_heap_bytes' AS column_name, 'range' AS check_name, CAST((SELECT count(*) FROM stg_device_heartbeats WHERE min_heap_bytes IS NOT NULL AND NOT (min_heap_bytes >= 0 AND min_heap_bytes <= 1000000)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_device_heartbeats' AS table_name, 'reception_ts' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_device_heartbeats WHERE reception_ts IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_conformity_rules' AS table_name, 'rule_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_conformity_rules WHERE rule_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_conformity_rules' AS table_name, 'rule_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT rule_id FROM stg_conformity_rules WHERE rule_id IS NOT NULL GROUP BY rule_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_conformity_rules' AS table_name, 'site_ref' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_conformity_rules WHERE site_ref IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_conformity_rules' AS table_name, 'metric_type' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_conformity_rules WHERE metric_type IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_conformity_rules' AS table_name, 'metric_type' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT metric_type) FROM stg_conformity_rules WHERE metric_type IS NOT NULL AND metric_type NOT IN ('temperature_range', 'humidity_floor', 'humidity_ceiling', 'temperature_stability', 'uptime_ratio', 'data_validity')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_conformity_rules' AS table_name, 'min_allowed' AS column_name, 'range' AS check_name, CAST((SELECT count(*) FROM stg_conformity_rules WHERE min_allowed IS NOT NULL AND NOT (min_allowed >= -50 AND min_allowed <= 100)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_conformity_rules' AS table_name, 'max_allowed' AS column_name, 'range' AS check_name, CAST((SELECT count(*) FROM stg_conformity_rules WHERE max_allowed IS NOT NULL AND NOT (max_allowed >= -50 AND max_allowed <= 100)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_conformity_rules' AS table_name, 'criticality_level' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_conformity_rules WHERE criticality_level IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_conformity_rules' AS table_name, 'criticality_level' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT criticality_level) FROM stg_conformity_rules WHERE criticality_level IS NOT NULL AND criticality_level NOT IN ('LOW', 'MEDIUM', 'HIGH')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_conformity_rules' AS table_name, 'description' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_conformity_rules WHERE description IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_conformity_rules' AS table_name, 'created_ts' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_conformity_rules WHERE created_ts IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_conformity_rules' AS table_name, 'updated_ts' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_conformity_rules WHERE updated_ts IS NULL) AS BIGINT) AS failures
)
SELECT *, failures = 0 AS passed FROM checks
