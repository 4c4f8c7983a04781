-- with: _warehouse
grains AS (
SELECT 'fct_daily_sensor_reading' AS table_name, CAST((SELECT count(*) FROM fct_daily_sensor_reading) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT device_sk, site_sk, event_day_sk FROM fct_daily_sensor_reading GROUP BY device_sk, site_sk, event_day_sk HAVING count(*) > 1)) AS BIGINT) AS repeated_grains,
       CAST((SELECT count(*) FROM fct_daily_sensor_reading WHERE device_sk IS NULL OR site_sk IS NULL OR event_day_sk IS NULL) AS BIGINT) AS null_grains
UNION ALL
SELECT 'fct_daily_sensor_health' AS table_name, CAST((SELECT count(*) FROM fct_daily_sensor_health) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT device_sk, site_sk, event_day_sk FROM fct_daily_sensor_health GROUP BY device_sk, site_sk, event_day_sk HAVING count(*) > 1)) AS BIGINT) AS repeated_grains,
       CAST((SELECT count(*) FROM fct_daily_sensor_health WHERE device_sk IS NULL OR site_sk IS NULL OR event_day_sk IS NULL) AS BIGINT) AS null_grains
UNION ALL
SELECT 'int_daily_site_env' AS table_name, CAST((SELECT count(*) FROM int_daily_site_env) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT site_sk, event_day_sk FROM int_daily_site_env GROUP BY site_sk, event_day_sk HAVING count(*) > 1)) AS BIGINT) AS repeated_grains,
       CAST((SELECT count(*) FROM int_daily_site_env WHERE site_sk IS NULL OR event_day_sk IS NULL) AS BIGINT) AS null_grains
UNION ALL
SELECT 'fct_daily_site_compliance' AS table_name, CAST((SELECT count(*) FROM fct_daily_site_compliance) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT rule_sk, event_day_sk FROM fct_daily_site_compliance GROUP BY rule_sk, event_day_sk HAVING count(*) > 1)) AS BIGINT) AS repeated_grains,
       CAST((SELECT count(*) FROM fct_daily_site_compliance WHERE rule_sk IS NULL OR event_day_sk IS NULL) AS BIGINT) AS null_grains
UNION ALL
SELECT 'daily_site_compliance_summary' AS table_name, CAST((SELECT count(*) FROM daily_site_compliance_summary) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT site_sk, event_day_sk FROM daily_site_compliance_summary GROUP BY site_sk, event_day_sk HAVING count(*) > 1)) AS BIGINT) AS repeated_grains,
       CAST((SELECT count(*) FROM daily_site_compliance_summary WHERE site_sk IS NULL OR event_day_sk IS NULL) AS BIGINT) AS null_grains
)
SELECT *, repeated_grains = 0 AND null_grains = 0 AS passed FROM grains
