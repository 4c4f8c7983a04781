-- with: _warehouse
rows_ AS (SELECT device_source_id, event_ts, uptime_secs,
                 lag(uptime_secs) OVER (PARTITION BY device_source_id ORDER BY event_ts, uptime_secs) AS prev_uptime
          FROM heartbeats_ids WHERE uptime_secs IS NOT NULL)
SELECT device_source_id, CAST(event_ts AS DATE) AS event_day, CAST(count(*) AS BIGINT) AS reboots,
       max(prev_uptime) AS max_uptime_before_reboot
FROM rows_ WHERE uptime_secs < prev_uptime
GROUP BY 1, 2
