-- with: _warehouse
SELECT * FROM int_conformity_rules
