-- with: _warehouse
SELECT * FROM stg_sensor_data
