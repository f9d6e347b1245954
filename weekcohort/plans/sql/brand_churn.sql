-- Brand churn matrix of week 2025-06-02.
SELECT
    business_name,
    DATE '2025-06-02' AS time_period,
    CAST(count(DISTINCT passenger_id) AS BIGINT) AS distinct_pax_id,
    CAST(sum(CASE WHEN pax_label = 'Yet to order within 28 days' THEN 1 ELSE 0 END) AS BIGINT) AS yet_to_order_within_28,
    CAST(sum(CASE WHEN pax_label = 'Churn Pax' THEN 1 ELSE 0 END) AS BIGINT) AS churn_pax,
    CAST(sum(CASE WHEN pax_label = 'Yet to order within 28 days' THEN past_no_of_orders ELSE 0 END) AS BIGINT) AS yet_to_order_past_no_of_orders,
    CAST(sum(CASE WHEN pax_label = 'Churn Pax' THEN past_no_of_orders ELSE 0 END) AS BIGINT) AS churn_pax_past_no_of_orders,
    sum(CASE WHEN pax_label = 'Yet to order within 28 days' THEN past_gmv_usd ELSE 0.0 END) AS yet_to_order_past_gmv_usd,
    sum(CASE WHEN pax_label = 'Churn Pax' THEN past_gmv_usd ELSE 0.0 END) AS churn_pax_past_gmv_usd,
    sum(CASE WHEN pax_label = 'Yet to order within 28 days' THEN past_promo_expense_usd ELSE 0.0 END) AS yet_to_order_past_promo_expense_usd,
    sum(CASE WHEN pax_label = 'Churn Pax' THEN past_promo_expense_usd ELSE 0.0 END) AS churn_pax_past_promo_expense_usd,
    DATE '2025-06-02' AS partition_date
FROM ({{lapsed_by_brand}})
GROUP BY business_name
