-- uses: balance_roll_forward, status_transitions, arrears_ageing
-- uses: maturity_ladder, missing_snapshots
SELECT 'balance_roll_forward' AS view_name, count(*) AS row_count FROM balance_roll_forward
UNION ALL SELECT 'status_transitions', count(*) FROM status_transitions
UNION ALL SELECT 'arrears_ageing', count(*) FROM arrears_ageing
UNION ALL SELECT 'maturity_ladder', count(*) FROM maturity_ladder
UNION ALL SELECT 'missing_snapshots', count(*) FROM missing_snapshots
