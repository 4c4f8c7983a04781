-- with: _warehouse
SELECT CAST(row_number() OVER (ORDER BY high_failures DESC, medium_failures DESC, low_failures DESC,
                                      v.site_source_id) AS INTEGER) AS rank,
       v.site_source_id, s.site_name, high_failures, medium_failures, low_failures
FROM (
  SELECT site_source_id,
         CAST(count(*) FILTER (WHERE criticality_level = 'HIGH') AS BIGINT) AS high_failures,
         CAST(count(*) FILTER (WHERE criticality_level = 'MEDIUM') AS BIGINT) AS medium_failures,
         CAST(count(*) FILTER (WHERE criticality_level = 'LOW') AS BIGINT) AS low_failures
  FROM violation_log GROUP BY site_source_id
) v
LEFT JOIN dim_sites s ON s.site_source_id = v.site_source_id AND s.is_current
ORDER BY rank
LIMIT 10
