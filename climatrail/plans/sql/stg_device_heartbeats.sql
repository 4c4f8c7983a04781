-- with: _warehouse
SELECT * FROM stg_device_heartbeats
