-- with: _warehouse
SELECT device_source_id, device_mac_addr, prev_site AS from_site_source_id,
       site_source_id AS to_site_source_id, valid_from_ts AS moved_at
FROM (
  SELECT *, lag(site_source_id) OVER w AS prev_site, row_number() OVER w AS pos
  FROM snapshot_devices WINDOW w AS (PARTITION BY device_source_id ORDER BY valid_from_ts)
)
WHERE pos > 1 AND prev_site IS DISTINCT FROM site_source_id
