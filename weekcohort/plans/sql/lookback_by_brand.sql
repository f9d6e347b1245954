-- Per customer and brand over rollup weeks 2025-04-07..2025-05-26.
SELECT passenger_id, business_name,
       min(min_date_local) AS min_date_local, max(max_date_local) AS max_date_local,
       CAST(sum(no_of_orders) AS BIGINT) AS no_of_orders, sum(gmv_usd) AS gmv_usd, sum(promo_expense_usd) AS promo_expense_usd
FROM ({{rollup}})
WHERE week_of BETWEEN DATE '2025-04-07' AND DATE '2025-05-26'
GROUP BY 1, 2
