-- with: _warehouse
times AS (SELECT DISTINCT device_source_id, event_ts FROM heartbeats_ids),
paired AS (SELECT device_source_id, lag(event_ts) OVER (PARTITION BY device_source_id ORDER BY event_ts) AS gap_start,
                  event_ts AS gap_end FROM times)
SELECT device_source_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM paired WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 30
