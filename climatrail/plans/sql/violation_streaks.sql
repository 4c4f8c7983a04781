-- with: _warehouse
SELECT rule_sk, min(event_day_sk) AS streak_start, max(event_day_sk) AS streak_end,
       CAST(max(event_day_sk) - min(event_day_sk) + 1 AS INTEGER) AS days
FROM (
  SELECT rule_sk, event_day_sk,
         event_day_sk - CAST(row_number() OVER (PARTITION BY rule_sk ORDER BY event_day_sk) AS INTEGER) AS grp
  FROM fct_daily_site_compliance WHERE is_compliant = false
)
GROUP BY rule_sk, grp
