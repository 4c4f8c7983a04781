-- with: _warehouse
SELECT * FROM snapshot_sites
