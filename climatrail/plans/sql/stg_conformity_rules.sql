-- with: _warehouse
SELECT * FROM stg_conformity_rules
