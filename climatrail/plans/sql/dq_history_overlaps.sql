-- with: _warehouse
versions AS (
  SELECT 'site' AS entity, site_source_id AS source_id, valid_from_ts, valid_to_ts FROM snapshot_sites
  UNION ALL SELECT 'device', device_source_id, valid_from_ts, valid_to_ts FROM snapshot_devices
  UNION ALL SELECT 'rule', rule_id, valid_from_ts, valid_to_ts FROM snapshot_rules
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY entity, source_id ORDER BY valid_from_ts) AS k FROM versions),
pairs AS (
  SELECT a.entity, a.source_id, count(*) AS overlaps
  FROM numbered a JOIN numbered b ON a.entity = b.entity AND a.source_id = b.source_id AND a.k < b.k
   AND a.valid_from_ts < coalesce(b.valid_to_ts, TIMESTAMP '9999-12-31')
   AND b.valid_from_ts < coalesce(a.valid_to_ts, TIMESTAMP '9999-12-31')
  GROUP BY 1, 2
),
per_key AS (
  SELECT entity, source_id, CAST(count(*) FILTER (WHERE valid_to_ts IS NULL) AS BIGINT) AS open_versions
  FROM versions GROUP BY 1, 2
)
SELECT k.entity, k.source_id, CAST(coalesce(p.overlaps, 0) AS BIGINT) AS overlaps, k.open_versions
FROM per_key k LEFT JOIN pairs p ON p.entity = k.entity AND p.source_id = k.source_id
WHERE coalesce(p.overlaps, 0) > 0 OR k.open_versions <> 1
