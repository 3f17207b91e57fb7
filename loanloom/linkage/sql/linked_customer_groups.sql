-- uses: account_snapshots
WITH RECURSIVE held AS (
    SELECT ACCOUNT_NUMBER, CIF_CUSTOMER_KEY AS customer,
           sum(ACCOUNT_BALANCE) FILTER (
               loan_state = 'live'
               AND INFORMATION_DATE = (SELECT max(INFORMATION_DATE) FROM account_snapshots)
           ) AS balance
    FROM account_snapshots
    WHERE CIF_CUSTOMER_KEY NOT LIKE '       %'
    GROUP BY ACCOUNT_NUMBER, CIF_CUSTOMER_KEY
),
links AS (
    SELECT DISTINCT a.customer, b.customer AS other FROM held a JOIN held b USING (ACCOUNT_NUMBER)
),
reached (start, customer) AS (
    SELECT customer, customer FROM links GROUP BY customer HAVING customer = min(other)
    UNION
    SELECT start, other FROM reached JOIN links USING (customer) WHERE other > start
),
members AS (SELECT customer, min(start) AS group_key FROM reached GROUP BY ALL),
totals AS (
    SELECT group_key,
           count(DISTINCT customer) AS group_size,
           count(DISTINCT ACCOUNT_NUMBER) AS group_accounts,
           coalesce(sum(balance), 0) AS group_balance
    FROM members JOIN held USING (customer)
    GROUP BY ALL
)
SELECT customer AS CIF_CUSTOMER_KEY, totals.* FROM members JOIN totals USING (group_key)
