-- uses: snapshots_with_next, status_transitions
WITH RECURSIVE states AS (
    SELECT coalesce(SOURCE_ACCOUNT_STATUS_CODE, 'unknown') AS state,
           count(*) FILTER (next_date IS NULL) AS accounts
    FROM snapshots_with_next
    GROUP BY ALL
    UNION ALL
    SELECT 'gone', 0
),
rates AS (
    SELECT from_status AS state, to_status AS target,
           sum(accounts) / sum(sum(accounts)) OVER (PARTITION BY from_status) AS rate
    FROM status_transitions
    GROUP BY from_status, to_status
    UNION ALL
    SELECT state, state, if(state IN (SELECT from_status FROM status_transitions), 0, 1) FROM states
),
projected (step, state, expected_accounts) AS (
    SELECT 0, state, accounts::DOUBLE FROM states
    UNION ALL
    SELECT step + 1, target, sum(expected_accounts * rate)
    FROM projected JOIN rates USING (state)
    WHERE step < 12
    GROUP BY step, target
)
SELECT * FROM projected WHERE step > 0
