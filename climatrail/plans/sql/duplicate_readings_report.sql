SELECT time, device_mac_addr, temperature, humidity, reception_time, CAST(count(*) AS BIGINT) AS copies
FROM raw_sensor_data
GROUP BY time, device_mac_addr, temperature, humidity, reception_time
HAVING count(*) > 1
