-- with: _warehouse
SELECT device_mac_addr, event_day, measure, CAST(count(*) AS BIGINT) AS rows, min(v) AS min_value,
       max(v) AS max_value
FROM (
  SELECT device_mac_addr, CAST(event_ts AS DATE) AS event_day, 'temperature' AS measure, temperature_celsius AS v
  FROM stg_sensor_data WHERE NOT (temperature_celsius >= -50 AND temperature_celsius <= 80)
  UNION ALL
  SELECT device_mac_addr, CAST(event_ts AS DATE), 'humidity', humidity_percentage
  FROM stg_sensor_data WHERE NOT (humidity_percentage >= 0 AND humidity_percentage <= 100)
)
GROUP BY device_mac_addr, event_day, measure
