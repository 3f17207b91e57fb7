-- uses: reporting_flow
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS holders
    FROM (SELECT DISTINCT CIF_CUSTOMER_KEY AS customer, product_sub_code AS product
          FROM reporting_flow
          WHERE CIF_CUSTOMER_KEY IS NOT NULL AND product_sub_code IS NOT NULL)
)
SELECT a.product AS product_a, b.product AS product_b,
       count(*) AS customers_both,
       a.holders AS customers_a, b.holders AS customers_b,
       count(*) * (SELECT count(DISTINCT customer) FROM holdings) / (a.holders * b.holders) AS lift
FROM holdings a
JOIN holdings b ON a.customer = b.customer AND a.product < b.product
GROUP BY a.product, b.product, a.holders, b.holders
