-- with: _warehouse
SELECT * FROM violation_log
