-- with: _warehouse
SELECT * FROM stg_sites
