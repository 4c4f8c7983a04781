-- with: _warehouse
SELECT CAST(event_ts AS DATE) AS event_day, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE CAST(reception_ts AS DATE) > CAST(event_ts AS DATE)) AS BIGINT) AS late_readings,
       CAST(max(trunc((epoch_us(reception_ts) - epoch_us(event_ts)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM stg_sensor_data WHERE reception_ts IS NOT NULL
GROUP BY 1
