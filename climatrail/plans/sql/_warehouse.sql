-- The warehouse layers over the landed tables, in plain SQL (DuckDB dialect).
-- Shared by the query statements that start with "-- with: _warehouse".
-- Histories: every state of an entity table under its later change rows,
-- and a version wherever no earlier state of the key reached that change time.
stg_sites AS (
  SELECT CAST(id AS INTEGER) AS site_source_id, substr(site_ref, 1, 8) AS site_ref,
         substr(site_name, 1, 30) AS site_name, substr(description, 1, 255) AS site_description,
         CAST(created_at AS TIMESTAMP) AS created_ts, CAST(updated_at AS TIMESTAMP) AS updated_ts
  FROM raw_sites
  WHERE id IS NOT NULL AND site_ref IS NOT NULL AND created_at IS NOT NULL
),
stg_devices AS (
  SELECT CAST(id AS INTEGER) AS device_source_id, substr(device_mac_addr, 1, 17) AS device_mac_addr,
         substr(site_ref, 1, 8) AS site_ref,
         CAST(created_at AS TIMESTAMP) AS created_ts, CAST(updated_at AS TIMESTAMP) AS updated_ts
  FROM raw_devices
  WHERE id IS NOT NULL AND device_mac_addr IS NOT NULL AND site_ref IS NOT NULL
),
stg_sensor_data AS (
  SELECT CAST(time AS TIMESTAMP) AS event_ts, substr(device_mac_addr, 1, 17) AS device_mac_addr,
         CAST(temperature AS DOUBLE) AS temperature_celsius, CAST(humidity AS DOUBLE) AS humidity_percentage,
         CAST(reception_time AS TIMESTAMP) AS reception_ts
  FROM raw_sensor_data
  WHERE time IS NOT NULL AND device_mac_addr IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
),
stg_device_heartbeats AS (
  SELECT CAST(time AS TIMESTAMP) AS event_ts, substr(device_mac_addr, 1, 17) AS device_mac_addr,
         CAST(rssi AS INTEGER) AS rssi_dbm, CAST(free_heap AS INTEGER) AS free_heap_bytes,
         CAST(uptime AS INTEGER) AS uptime_secs, CAST(min_heap AS INTEGER) AS min_heap_bytes,
         CAST(ntp_sync AS BOOLEAN) AS ntp_sync, CAST(reception_time AS TIMESTAMP) AS reception_ts
  FROM raw_device_heartbeats
  WHERE time IS NOT NULL AND device_mac_addr IS NOT NULL
),
stg_conformity_rules AS (
  SELECT CAST(id AS INTEGER) AS rule_id, site_ref, metric_type,
         CAST(min_allowed AS DECIMAL(18, 6)) AS min_allowed, CAST(max_allowed AS DECIMAL(18, 6)) AS max_allowed,
         criticality AS criticality_level, description,
         CAST(created_at AS TIMESTAMP) AS created_ts, CAST(updated_at AS TIMESTAMP) AS updated_ts
  FROM conformity_rules
),
site_chg AS (
  SELECT c.*, CAST(c.updated_at AS TIMESTAMP) AS t,
         concat_ws(chr(1), coalesce(c.id, ''), coalesce(c.site_ref, ''), coalesce(c.site_name, ''),
                   coalesce(c.description, ''), coalesce(c.created_at, ''), coalesce(c.updated_at, '')) AS tb
  FROM site_changes c
  WHERE CAST(c.updated_at AS TIMESTAMP) >
        (SELECT coalesce(max(CAST(updated_at AS TIMESTAMP)), TIMESTAMP '1900-01-01') FROM raw_sites)
),
site_states AS (
  SELECT id, site_ref, site_name, description, created_at, updated_at, CAST(NULL AS TIMESTAMP) AS t, '' AS tb
  FROM raw_sites
  UNION ALL
  SELECT b.id, b.site_ref, c.site_name, c.description, b.created_at, c.updated_at, c.t, c.tb
  FROM raw_sites b JOIN site_chg c ON c.site_ref = b.site_ref
  UNION ALL
  SELECT first_value(id) OVER w, site_ref, site_name, description, first_value(created_at) OVER w,
         updated_at, t, tb
  FROM site_chg
  WHERE site_ref IS NOT NULL
    AND site_ref NOT IN (SELECT site_ref FROM raw_sites WHERE site_ref IS NOT NULL)
  WINDOW w AS (PARTITION BY site_ref ORDER BY t, tb ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
  UNION ALL
  SELECT id, site_ref, site_name, description, created_at, updated_at, t, tb FROM site_chg WHERE site_ref IS NULL
),
site_staged AS (
  SELECT DISTINCT CAST(id AS INTEGER) AS site_source_id, substr(site_ref, 1, 8) AS site_ref,
         substr(site_name, 1, 30) AS site_name, substr(description, 1, 255) AS site_description,
         CAST(created_at AS TIMESTAMP) AS created_ts, CAST(updated_at AS TIMESTAMP) AS updated_ts, t,
         concat_ws(chr(1), coalesce(id, ''), coalesce(site_ref, ''), coalesce(site_name, ''),
                   coalesce(description, ''), coalesce(created_at, ''), coalesce(updated_at, '')) AS tb
  FROM site_states
  WHERE id IS NOT NULL AND site_ref IS NOT NULL AND created_at IS NOT NULL
),
site_opened AS (
  SELECT s.* FROM site_staged s
  WHERE s.updated_ts IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM site_staged p
      WHERE p.site_source_id = s.site_source_id AND p.updated_ts >= s.updated_ts
        AND ((p.t IS NULL AND s.t IS NOT NULL) OR p.t < s.t
             OR (p.t IS NOT DISTINCT FROM s.t
                 AND (p.updated_ts < s.updated_ts OR (p.updated_ts = s.updated_ts AND p.tb < s.tb)))))
),
snapshot_sites AS (
  SELECT md5(CAST(site_source_id AS VARCHAR) || '|' || CAST(updated_ts AS VARCHAR)) AS site_sk,
         site_source_id, site_ref, site_name, site_description, created_ts, updated_ts,
         updated_ts AS valid_from_ts,
         lead(updated_ts) OVER (PARTITION BY site_source_id ORDER BY updated_ts) AS valid_to_ts
  FROM site_opened
),
dim_sites AS (
  SELECT site_sk, site_source_id, site_ref, site_name, site_description, valid_from_ts, valid_to_ts,
         valid_to_ts IS NULL AS is_current
  FROM snapshot_sites
),
site_pairs AS (SELECT DISTINCT site_ref, site_source_id FROM snapshot_sites),
device_chg AS (
  SELECT c.*, CAST(c.updated_at AS TIMESTAMP) AS t,
         concat_ws(chr(1), coalesce(c.id, ''), coalesce(c.device_mac_addr, ''), coalesce(c.site_ref, ''),
                   coalesce(c.created_at, ''), coalesce(c.updated_at, '')) AS tb
  FROM device_changes c
  WHERE CAST(c.updated_at AS TIMESTAMP) >
        (SELECT coalesce(max(CAST(updated_at AS TIMESTAMP)), TIMESTAMP '1900-01-01') FROM raw_devices)
),
device_states AS (
  SELECT id, device_mac_addr, site_ref, created_at, updated_at, CAST(NULL AS TIMESTAMP) AS t, '' AS tb
  FROM raw_devices
  UNION ALL
  SELECT b.id, b.device_mac_addr, c.site_ref, b.created_at, c.updated_at, c.t, c.tb
  FROM raw_devices b JOIN device_chg c ON c.device_mac_addr = b.device_mac_addr
  UNION ALL
  SELECT first_value(id) OVER w, device_mac_addr, site_ref, first_value(created_at) OVER w, updated_at, t, tb
  FROM device_chg
  WHERE device_mac_addr IS NOT NULL
    AND device_mac_addr NOT IN (SELECT device_mac_addr FROM raw_devices WHERE device_mac_addr IS NOT NULL)
  WINDOW w AS (PARTITION BY device_mac_addr ORDER BY t, tb ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
  UNION ALL
  SELECT id, device_mac_addr, site_ref, created_at, updated_at, t, tb FROM device_chg WHERE device_mac_addr IS NULL
),
device_staged AS (
  SELECT DISTINCT CAST(d.id AS INTEGER) AS device_source_id, substr(d.device_mac_addr, 1, 17) AS device_mac_addr,
         p.site_source_id, CAST(d.created_at AS TIMESTAMP) AS created_ts,
         CAST(d.updated_at AS TIMESTAMP) AS updated_ts, d.t,
         concat_ws(chr(1), coalesce(d.id, ''), coalesce(d.device_mac_addr, ''), coalesce(d.site_ref, ''),
                   coalesce(d.created_at, ''), coalesce(d.updated_at, '')) AS tb
  FROM device_states d LEFT JOIN site_pairs p ON p.site_ref = substr(d.site_ref, 1, 8)
  WHERE d.id IS NOT NULL AND d.device_mac_addr IS NOT NULL AND d.site_ref IS NOT NULL
),
device_opened AS (
  SELECT s.* FROM device_staged s
  WHERE s.updated_ts IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM device_staged p
      WHERE p.device_source_id = s.device_source_id AND p.updated_ts >= s.updated_ts
        AND ((p.t IS NULL AND s.t IS NOT NULL) OR p.t < s.t
             OR (p.t IS NOT DISTINCT FROM s.t
                 AND (p.updated_ts < s.updated_ts OR (p.updated_ts = s.updated_ts AND p.tb < s.tb)))))
),
snapshot_devices AS (
  SELECT md5(CAST(device_source_id AS VARCHAR) || '|' || CAST(updated_ts AS VARCHAR)) AS device_sk,
         device_source_id, device_mac_addr, site_source_id, created_ts, updated_ts,
         updated_ts AS valid_from_ts,
         lead(updated_ts) OVER (PARTITION BY device_source_id ORDER BY updated_ts) AS valid_to_ts
  FROM device_opened
),
dim_devices AS (
  SELECT device_sk, device_source_id, device_mac_addr, site_source_id, valid_from_ts, valid_to_ts,
         valid_to_ts IS NULL AS is_current
  FROM snapshot_devices
),
int_devices AS (
  SELECT d.device_source_id, d.device_mac_addr, s.site_source_id, d.created_ts, d.updated_ts
  FROM stg_devices d LEFT JOIN (SELECT site_ref, site_source_id FROM stg_sites) s ON s.site_ref = d.site_ref
),
int_conformity_rules AS (
  SELECT r.rule_id, p.site_source_id, r.metric_type, r.min_allowed, r.max_allowed, r.criticality_level,
         r.description, r.created_ts, r.updated_ts
  FROM stg_conformity_rules r JOIN site_pairs p ON p.site_ref = r.site_ref
  WHERE r.rule_id IS NOT NULL
),
snapshot_rules AS (
  SELECT md5(CAST(rule_id AS VARCHAR) || '|' || coalesce(CAST(updated_ts AS VARCHAR), '')) AS rule_sk,
         rule_id, site_source_id, metric_type, min_allowed, max_allowed, criticality_level, description,
         created_ts, updated_ts, updated_ts AS valid_from_ts, CAST(NULL AS TIMESTAMP) AS valid_to_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY updated_ts DESC NULLS LAST) AS rn
        FROM int_conformity_rules)
  WHERE rn = 1
),
dim_conformity_rules AS (
  SELECT rule_sk, rule_id, site_source_id, metric_type, min_allowed, max_allowed, criticality_level,
         description, valid_from_ts, valid_to_ts, valid_to_ts IS NULL AS is_current
  FROM snapshot_rules
),
readings_ids AS (
  SELECT d.device_sk, s.site_sk, d.device_source_id, d.site_source_id, r.device_mac_addr, r.event_ts,
         CAST(r.event_ts AS DATE) AS event_day, r.temperature_celsius, r.humidity_percentage
  FROM stg_sensor_data r
  JOIN dim_devices d ON d.device_mac_addr = r.device_mac_addr
   AND d.valid_from_ts <= r.event_ts AND (d.valid_to_ts IS NULL OR r.event_ts < d.valid_to_ts)
  JOIN dim_sites s ON s.site_source_id = d.site_source_id
   AND s.valid_from_ts <= r.event_ts AND (s.valid_to_ts IS NULL OR r.event_ts < s.valid_to_ts)
  WHERE CAST(r.event_ts AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2050-12-31'
),
readings_at_event_time AS (
  SELECT device_sk, site_sk, event_ts, event_day, temperature_celsius, humidity_percentage FROM readings_ids
),
heartbeats_ids AS (
  SELECT d.device_sk, s.site_sk, d.device_source_id, d.site_source_id, h.device_mac_addr, h.event_ts,
         CAST(h.event_ts AS DATE) AS event_day, h.rssi_dbm, h.free_heap_bytes, h.min_heap_bytes,
         h.uptime_secs, h.ntp_sync
  FROM stg_device_heartbeats h
  JOIN dim_devices d ON d.device_mac_addr = h.device_mac_addr
   AND d.valid_from_ts <= h.event_ts AND (d.valid_to_ts IS NULL OR h.event_ts < d.valid_to_ts)
  JOIN dim_sites s ON s.site_source_id = d.site_source_id
   AND s.valid_from_ts <= h.event_ts AND (s.valid_to_ts IS NULL OR h.event_ts < s.valid_to_ts)
  WHERE CAST(h.event_ts AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2050-12-31'
),
heartbeats_at_event_time AS (
  SELECT device_sk, site_sk, event_ts, event_day, rssi_dbm, free_heap_bytes, min_heap_bytes, uptime_secs, ntp_sync
  FROM heartbeats_ids
),
fct_daily_sensor_reading AS (
  SELECT device_sk, site_sk, event_day AS event_day_sk,
         avg(temperature_celsius) AS avg_temperature_celsius, min(temperature_celsius) AS min_temperature_celsius,
         max(temperature_celsius) AS max_temperature_celsius, avg(humidity_percentage) AS avg_humidity_percentage,
         min(humidity_percentage) AS min_humidity_percentage, max(humidity_percentage) AS max_humidity_percentage,
         CAST(count(*) AS BIGINT) AS total_readings
  FROM readings_at_event_time GROUP BY device_sk, site_sk, event_day
),
fct_daily_sensor_health AS (
  SELECT device_sk, site_sk, event_day AS event_day_sk,
         avg(rssi_dbm) AS avg_rssi_dbm, min(rssi_dbm) AS min_rssi_dbm, max(rssi_dbm) AS max_rssi_dbm,
         avg(free_heap_bytes) AS avg_free_heap_bytes, min(free_heap_bytes) AS min_free_heap_bytes,
         max(free_heap_bytes) AS max_free_heap_bytes,
         avg(min_heap_bytes) AS avg_min_heap_bytes, min(min_heap_bytes) AS min_min_heap_bytes,
         max(min_heap_bytes) AS max_min_heap_bytes,
         avg(uptime_secs) AS avg_uptime_secs, min(uptime_secs) AS min_uptime_secs, max(uptime_secs) AS max_uptime_secs,
         CAST(count(*) FILTER (WHERE ntp_sync) AS BIGINT) AS ntp_sync_count,
         CAST(count(*) AS BIGINT) AS total_heartbeats,
         CAST(count(*) * 100 // 1440 AS BIGINT) AS heartbeat_coverage_percentage
  FROM heartbeats_at_event_time GROUP BY device_sk, site_sk, event_day
),
site_day_dec AS (
  -- Device extremes as exact decimals of their text (NULL for NaN), with NaN flags.
  SELECT site_sk, event_day_sk, total_readings,
         CASE WHEN isnan(min_temperature_celsius) THEN NULL
              ELSE CAST(CAST(min_temperature_celsius AS VARCHAR) AS DECIMAL(38, 20)) END AS t_lo_d,
         CASE WHEN isnan(max_temperature_celsius) THEN NULL
              ELSE CAST(CAST(max_temperature_celsius AS VARCHAR) AS DECIMAL(38, 20)) END AS t_hi_d,
         CASE WHEN isnan(min_humidity_percentage) THEN NULL
              ELSE CAST(CAST(min_humidity_percentage AS VARCHAR) AS DECIMAL(38, 20)) END AS h_lo_d,
         CASE WHEN isnan(max_humidity_percentage) THEN NULL
              ELSE CAST(CAST(max_humidity_percentage AS VARCHAR) AS DECIMAL(38, 20)) END AS h_hi_d,
         isnan(min_temperature_celsius) AS t_lo_nan, isnan(max_temperature_celsius) AS t_hi_nan,
         isnan(min_humidity_percentage) AS h_lo_nan, isnan(max_humidity_percentage) AS h_hi_nan
  FROM fct_daily_sensor_reading
),
site_day AS (
  -- Means of device extremes, exact over the decimal text of each value; NaN if any is NaN.
  SELECT site_sk, event_day_sk,
         CASE WHEN bool_or(t_lo_nan) THEN 'NaN'::DOUBLE ELSE CAST(sum(t_lo_d) / count(t_lo_d) AS DOUBLE) END AS t_lo,
         CASE WHEN bool_or(t_hi_nan) THEN 'NaN'::DOUBLE ELSE CAST(sum(t_hi_d) / count(t_hi_d) AS DOUBLE) END AS t_hi,
         CASE WHEN bool_or(h_lo_nan) THEN 'NaN'::DOUBLE ELSE CAST(sum(h_lo_d) / count(h_lo_d) AS DOUBLE) END AS h_lo,
         CASE WHEN bool_or(h_hi_nan) THEN 'NaN'::DOUBLE ELSE CAST(sum(h_hi_d) / count(h_hi_d) AS DOUBLE) END AS h_hi,
         CAST(sum(total_readings) AS BIGINT) AS n
  FROM site_day_dec GROUP BY site_sk, event_day_sk
),
int_daily_site_env AS (
  SELECT site_sk, event_day_sk,
         t_lo AS min_temperature_celsius_on_site, t_hi AS max_temperature_celsius_on_site,
         t_hi - t_lo AS temperature_range_on_site,
         h_lo AS min_humidity_percentage_on_site, h_hi AS max_humidity_percentage_on_site,
         h_hi - h_lo AS humidity_range_on_site, abs(t_hi - t_lo) AS temperature_stability_on_site,
         CAST(CASE WHEN n >= 1440 THEN 1.0 ELSE n / 1440.0 END AS DOUBLE) AS uptime_ratio_on_site,
         CAST(CASE WHEN t_lo > 5 AND h_lo > 10 AND n >= 50 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS data_validity_on_site,
         n AS total_readings_on_site
  FROM site_day
),
compliance_detail AS (
  SELECT r.rule_sk, e.event_day_sk, r.metric_type,
         e.min_temperature_celsius_on_site, e.max_temperature_celsius_on_site, e.temperature_range_on_site,
         e.min_humidity_percentage_on_site, e.max_humidity_percentage_on_site, e.humidity_range_on_site,
         e.uptime_ratio_on_site, e.data_validity_on_site, e.total_readings_on_site,
         CASE r.metric_type
           WHEN 'temperature_range' THEN coalesce(e.min_temperature_celsius_on_site >= CAST(r.min_allowed AS DOUBLE)
                AND e.max_temperature_celsius_on_site <= CAST(r.max_allowed AS DOUBLE), false)
           WHEN 'humidity_floor' THEN coalesce(e.min_humidity_percentage_on_site >= CAST(r.min_allowed AS DOUBLE), false)
           WHEN 'humidity_ceiling' THEN coalesce(e.max_humidity_percentage_on_site <= CAST(r.max_allowed AS DOUBLE), false)
           WHEN 'temperature_stability' THEN coalesce(e.temperature_stability_on_site <= CAST(r.max_allowed AS DOUBLE), false)
           WHEN 'uptime_ratio' THEN coalesce(e.uptime_ratio_on_site >= CAST(r.min_allowed AS DOUBLE), false)
           WHEN 'data_validity' THEN coalesce(e.data_validity_on_site >= CAST(r.min_allowed AS DOUBLE), false)
         END AS is_compliant,
         s.site_sk, s.site_source_id, r.rule_id, r.criticality_level, r.min_allowed, r.max_allowed
  FROM int_daily_site_env e
  JOIN dim_sites s ON s.site_sk = e.site_sk AND s.is_current
  JOIN dim_conformity_rules r ON r.site_source_id = s.site_source_id AND r.is_current
),
fct_daily_site_compliance AS (
  SELECT rule_sk, event_day_sk, metric_type, min_temperature_celsius_on_site, max_temperature_celsius_on_site,
         temperature_range_on_site, min_humidity_percentage_on_site, max_humidity_percentage_on_site,
         humidity_range_on_site, uptime_ratio_on_site, data_validity_on_site, total_readings_on_site, is_compliant
  FROM compliance_detail
),
daily_site_compliance_summary AS (
  SELECT site_sk, event_day_sk,
         CAST(((200 * count(*) FILTER (WHERE is_compliant) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(3, 2))
           AS compliance_rate,
         CAST(count(*) FILTER (WHERE is_compliant = false AND criticality_level = 'HIGH') AS BIGINT)
           AS nb_critical_violations,
         CAST(count(*) AS BIGINT) AS total_metrics_evaluated
  FROM compliance_detail GROUP BY site_sk, event_day_sk
),
violation_log AS (
  SELECT site_sk, site_source_id, event_day_sk, rule_sk, rule_id, metric_type, criticality_level,
         min_allowed, max_allowed
  FROM compliance_detail WHERE is_compliant = false
)
