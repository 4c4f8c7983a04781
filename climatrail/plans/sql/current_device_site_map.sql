-- with: _warehouse
SELECT d.device_source_id, d.device_mac_addr, d.site_source_id, s.site_sk, s.site_ref, s.site_name
FROM dim_devices d
LEFT JOIN dim_sites s ON s.site_source_id = d.site_source_id AND s.is_current
WHERE d.is_current
