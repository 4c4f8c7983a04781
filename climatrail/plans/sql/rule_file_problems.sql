-- with: _warehouse
refs AS (SELECT DISTINCT site_ref FROM site_pairs),
tagged AS (
  SELECT r.*, count(*) OVER (PARTITION BY r.site_ref, r.metric_type) AS same,
         r.site_ref IN (SELECT site_ref FROM refs) AS known
  FROM conformity_rules r
)
SELECT id, site_ref, metric_type, 'unknown_site' AS problem FROM tagged WHERE known IS NOT TRUE
UNION ALL
SELECT id, site_ref, metric_type, 'unknown_metric' FROM tagged
WHERE metric_type IS NULL OR metric_type NOT IN ('temperature_range', 'humidity_floor', 'humidity_ceiling',
                                                 'temperature_stability', 'uptime_ratio', 'data_validity')
UNION ALL
SELECT id, site_ref, metric_type, 'missing_bound' FROM tagged
WHERE (metric_type IN ('temperature_range', 'humidity_floor', 'uptime_ratio', 'data_validity') AND min_allowed IS NULL)
   OR (metric_type IN ('temperature_range', 'humidity_ceiling', 'temperature_stability') AND max_allowed IS NULL)
UNION ALL
SELECT id, site_ref, metric_type, 'bad_criticality' FROM tagged
WHERE criticality IS NULL OR criticality NOT IN ('LOW', 'MEDIUM', 'HIGH')
UNION ALL
SELECT id, site_ref, metric_type, 'repeated_type' FROM tagged
WHERE site_ref IS NOT NULL AND metric_type IS NOT NULL AND same > 1
