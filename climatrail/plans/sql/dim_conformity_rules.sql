-- with: _warehouse
SELECT * FROM dim_conformity_rules
