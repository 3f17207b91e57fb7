-- Walks forwards from every origin; an account that no walk reaches lies on or behind a loop.
WITH RECURSIVE accounts AS (
    SELECT dm9_account_number AS account, min(dm9_prior_account) AS prior
    FROM account_master
    WHERE dm9_account_number IS NOT NULL
    GROUP BY ALL
),
origins AS (
    (SELECT account FROM accounts UNION SELECT prior FROM accounts WHERE prior IS NOT NULL)
    EXCEPT
    SELECT account FROM accounts WHERE prior IS NOT NULL
),
reached (account, origin, depth) AS (
    SELECT account, account, 0 FROM origins
    UNION ALL
    SELECT a.account, r.origin, r.depth + 1 FROM reached r JOIN accounts a ON a.prior = r.account
)
SELECT account AS dm9_account_number, origin AS origin_account, depth, origin IS NULL AS in_loop
FROM accounts
LEFT JOIN reached USING (account)
