-- with: _warehouse
SELECT d.device_source_id, d.device_mac_addr, d.site_ref
FROM stg_devices d LEFT JOIN stg_sites s ON s.site_ref = d.site_ref
WHERE s.site_source_id IS NULL
