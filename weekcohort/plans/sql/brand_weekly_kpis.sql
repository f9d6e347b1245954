-- Weekly customers, orders, USD GMV, promotion and promotion share per brand, from the rollup.
SELECT business_name, week_of, CAST(count(DISTINCT passenger_id) AS BIGINT) AS customers,
       CAST(sum(no_of_orders) AS BIGINT) AS orders, sum(gmv_usd) AS gmv_usd, sum(promo_expense_usd) AS promo_expense_usd,
       CASE WHEN sum(gmv_usd) <> 0 THEN sum(promo_expense_usd) / sum(gmv_usd) END AS promo_share
FROM ({{rollup}})
GROUP BY 1, 2
