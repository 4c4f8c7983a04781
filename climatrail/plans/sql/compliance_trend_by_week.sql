-- with: _warehouse
SELECT site_sk, week_start_date, days, avg_rate, critical_violations,
       avg_rate - lag(avg_rate) OVER (PARTITION BY site_sk ORDER BY week_start_date) AS rate_change
FROM (
  SELECT site_sk, CAST(event_day_sk - CAST(dayofweek(event_day_sk) AS INTEGER) AS DATE) AS week_start_date,
         CAST(count(*) AS BIGINT) AS days, CAST(sum(CAST(compliance_rate AS DECIMAL(38, 20))) / count(*) AS DOUBLE) AS avg_rate,
         CAST(sum(nb_critical_violations) AS BIGINT) AS critical_violations
  FROM daily_site_compliance_summary GROUP BY 1, 2
)
