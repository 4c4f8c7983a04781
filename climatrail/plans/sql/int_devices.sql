-- with: _warehouse
SELECT * FROM int_devices
