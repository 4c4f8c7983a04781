-- with: _warehouse
SELECT * FROM dim_sites
