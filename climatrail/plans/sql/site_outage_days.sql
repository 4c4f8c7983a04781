-- with: _warehouse
span AS (SELECT min(event_day) AS lo, max(event_day) AS hi FROM readings_ids),
days AS (SELECT CAST(d AS DATE) AS event_day FROM span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
placed AS (
  SELECT v.site_source_id, days.event_day, CAST(count(DISTINCT v.device_source_id) AS BIGINT) AS devices_placed
  FROM dim_devices v JOIN days
    ON v.valid_from_ts < CAST(days.event_day + INTERVAL 1 DAY AS TIMESTAMP)
   AND (v.valid_to_ts IS NULL OR v.valid_to_ts > CAST(days.event_day AS TIMESTAMP))
  WHERE v.site_source_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.* FROM placed p
WHERE NOT EXISTS (SELECT 1 FROM readings_ids r WHERE r.site_source_id = p.site_source_id AND r.event_day = p.event_day)
