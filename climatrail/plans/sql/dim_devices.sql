-- with: _warehouse
SELECT * FROM dim_devices
