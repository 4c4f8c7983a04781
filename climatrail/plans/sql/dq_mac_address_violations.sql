-- with: _warehouse
SELECT table_name, device_mac_addr, CAST(count(*) AS BIGINT) AS rows
FROM (
  SELECT 'raw_devices' AS table_name, device_mac_addr FROM stg_devices
  UNION ALL SELECT 'raw_sensor_data', device_mac_addr FROM stg_sensor_data
  UNION ALL SELECT 'raw_device_heartbeats', device_mac_addr FROM stg_device_heartbeats
  UNION ALL SELECT 'device_changes', substr(device_mac_addr, 1, 17) FROM device_changes
            WHERE id IS NOT NULL AND device_mac_addr IS NOT NULL AND site_ref IS NOT NULL
)
WHERE device_mac_addr IS NOT NULL
  AND NOT (length(device_mac_addr) = 17
           AND regexp_full_match(device_mac_addr, '([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}'))
GROUP BY table_name, device_mac_addr
