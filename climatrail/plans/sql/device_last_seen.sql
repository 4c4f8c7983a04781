-- with: _warehouse
seen AS (
  SELECT device_mac_addr, NULL::TIMESTAMP AS hb, event_ts AS rd, reception_ts FROM stg_sensor_data
  WHERE CAST(event_ts AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2050-12-31'
  UNION ALL
  SELECT device_mac_addr, event_ts, NULL, reception_ts FROM stg_device_heartbeats
  WHERE CAST(event_ts AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2050-12-31'
),
latest AS (SELECT device_mac_addr, max(hb) AS last_heartbeat_ts, max(rd) AS last_reading_ts FROM seen GROUP BY 1),
now_ AS (SELECT max(reception_ts) AS now FROM seen)
SELECT device_mac_addr, last_heartbeat_ts, last_reading_ts,
       CAST(CASE WHEN greatest(last_heartbeat_ts, last_reading_ts) > now THEN 0
                 ELSE trunc((epoch_us(now) - epoch_us(greatest(last_heartbeat_ts, last_reading_ts))) / 3600000000.0)
            END AS BIGINT) AS hours_silent
FROM latest, now_
