-- with: _warehouse
SELECT site_source_id, CAST(count(*) AS BIGINT) AS days, regr_slope(y, x) AS slope_per_day,
       avg(y) AS mean_temperature
FROM (SELECT site_source_id, event_day, avg(temperature_celsius) AS y,
             CAST(event_day - DATE '2025-01-01' AS DOUBLE) AS x
      FROM readings_ids WHERE NOT isnan(temperature_celsius) GROUP BY site_source_id, event_day)
GROUP BY site_source_id HAVING count(*) >= 2
