-- uses: snapshots_with_next
SELECT FINANCE_TYPE,
       count(*) AS pairs,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (SELECT *, CAPITAL_OUSTANDING AS x, next_capital AS y FROM snapshots_with_next)
WHERE loan_state = 'live' AND next_state <> 'other' AND x IS NOT NULL AND y IS NOT NULL
GROUP BY FINANCE_TYPE
