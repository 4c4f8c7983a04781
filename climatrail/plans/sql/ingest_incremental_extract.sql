SELECT * FROM sensor_data_arrivals
WHERE reception_time > (SELECT coalesce(max(CAST(reception_time AS TIMESTAMP)), TIMESTAMP '1900-01-01')
                        FROM raw_sensor_data)
