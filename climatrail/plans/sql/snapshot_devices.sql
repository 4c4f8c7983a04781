-- with: _warehouse
SELECT * FROM snapshot_devices
