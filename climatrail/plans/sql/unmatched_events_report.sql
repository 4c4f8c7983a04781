-- with: _warehouse
macs AS (SELECT DISTINCT device_mac_addr FROM dim_devices),
r_class AS (
  SELECT CASE
    WHEN r.time IS NULL OR r.device_mac_addr IS NULL OR r.temperature IS NULL OR r.humidity IS NULL THEN 'staging_null'
    WHEN substr(r.device_mac_addr, 1, 17) NOT IN (SELECT device_mac_addr FROM macs) THEN 'unknown_device'
    WHEN NOT EXISTS (SELECT 1 FROM dim_devices d WHERE d.device_mac_addr = substr(r.device_mac_addr, 1, 17)
           AND d.valid_from_ts <= CAST(r.time AS TIMESTAMP)
           AND (d.valid_to_ts IS NULL OR CAST(r.time AS TIMESTAMP) < d.valid_to_ts)) THEN 'no_device_version'
    WHEN NOT EXISTS (SELECT 1 FROM dim_devices d JOIN dim_sites s ON s.site_source_id = d.site_source_id
           WHERE d.device_mac_addr = substr(r.device_mac_addr, 1, 17)
           AND d.valid_from_ts <= CAST(r.time AS TIMESTAMP)
           AND (d.valid_to_ts IS NULL OR CAST(r.time AS TIMESTAMP) < d.valid_to_ts)
           AND s.valid_from_ts <= CAST(r.time AS TIMESTAMP)
           AND (s.valid_to_ts IS NULL OR CAST(r.time AS TIMESTAMP) < s.valid_to_ts)) THEN 'no_site_version'
    WHEN CAST(CAST(r.time AS TIMESTAMP) AS DATE) NOT BETWEEN DATE '1990-01-01' AND DATE '2050-12-31' THEN 'outside_calendar'
    ELSE 'matched' END AS reason
  FROM raw_sensor_data r
),
h_class AS (
  SELECT CASE
    WHEN h.time IS NULL OR h.device_mac_addr IS NULL THEN 'staging_null'
    WHEN substr(h.device_mac_addr, 1, 17) NOT IN (SELECT device_mac_addr FROM macs) THEN 'unknown_device'
    WHEN NOT EXISTS (SELECT 1 FROM dim_devices d WHERE d.device_mac_addr = substr(h.device_mac_addr, 1, 17)
           AND d.valid_from_ts <= CAST(h.time AS TIMESTAMP)
           AND (d.valid_to_ts IS NULL OR CAST(h.time AS TIMESTAMP) < d.valid_to_ts)) THEN 'no_device_version'
    WHEN NOT EXISTS (SELECT 1 FROM dim_devices d JOIN dim_sites s ON s.site_source_id = d.site_source_id
           WHERE d.device_mac_addr = substr(h.device_mac_addr, 1, 17)
           AND d.valid_from_ts <= CAST(h.time AS TIMESTAMP)
           AND (d.valid_to_ts IS NULL OR CAST(h.time AS TIMESTAMP) < d.valid_to_ts)
           AND s.valid_from_ts <= CAST(h.time AS TIMESTAMP)
           AND (s.valid_to_ts IS NULL OR CAST(h.time AS TIMESTAMP) < s.valid_to_ts)) THEN 'no_site_version'
    WHEN CAST(CAST(h.time AS TIMESTAMP) AS DATE) NOT BETWEEN DATE '1990-01-01' AND DATE '2050-12-31' THEN 'outside_calendar'
    ELSE 'matched' END AS reason
  FROM raw_device_heartbeats h
)
SELECT 'raw_sensor_data' AS table_name, reason, CAST(count(*) AS BIGINT) AS rows FROM r_class GROUP BY reason
UNION ALL
SELECT 'raw_device_heartbeats', reason, CAST(count(*) AS BIGINT) FROM h_class GROUP BY reason
