-- Brand lifecycle matrix of week 2025-06-02.
SELECT
    business_name,
    week_of,
    CAST(count(DISTINCT passenger_id) AS BIGINT) AS distinct_pax_id,
    CAST(sum(CASE WHEN pax_label = 'First GF order' THEN 1 ELSE 0 END) AS BIGINT) AS first_gf_order_pax,
    CAST(sum(CASE WHEN pax_label = 'Active Pax' THEN 1 ELSE 0 END) AS BIGINT) AS active_pax,
    CAST(sum(CASE WHEN pax_label = 'Resurrected Pax' THEN 1 ELSE 0 END) AS BIGINT) AS ressurrected_pax,
    CAST(sum(CASE WHEN pax_label = 'Not Found in past 8 weeks' THEN 1 ELSE 0 END) AS BIGINT) AS unknown_pax,
    CAST(sum(CASE WHEN pax_label = 'First GF order' THEN current_no_of_orders ELSE 0 END) AS BIGINT) AS first_gf_order_current_no_of_orders,
    CAST(sum(CASE WHEN pax_label = 'Active Pax' THEN current_no_of_orders ELSE 0 END) AS BIGINT) AS active_current_no_of_orders,
    CAST(sum(CASE WHEN pax_label = 'Resurrected Pax' THEN current_no_of_orders ELSE 0 END) AS BIGINT) AS ressurrected_current_no_of_orders,
    CAST(sum(CASE WHEN pax_label = 'Not Found in past 8 weeks' THEN current_no_of_orders ELSE 0 END) AS BIGINT) AS unknown_current_no_of_orders,
    sum(CASE WHEN pax_label = 'First GF order' THEN current_gmv_usd ELSE 0.0 END) AS first_gf_order_current_gmv_usd,
    sum(CASE WHEN pax_label = 'Active Pax' THEN current_gmv_usd ELSE 0.0 END) AS active_current_gmv_usd,
    sum(CASE WHEN pax_label = 'Resurrected Pax' THEN current_gmv_usd ELSE 0.0 END) AS ressurrected_current_gmv_usd,
    sum(CASE WHEN pax_label = 'Not Found in past 8 weeks' THEN current_gmv_usd ELSE 0.0 END) AS unknown_current_gmv_usd,
    sum(CASE WHEN pax_label = 'First GF order' THEN current_promo_expense_usd ELSE 0.0 END) AS first_gf_order_current_promo_expense_usd,
    sum(CASE WHEN pax_label = 'Active Pax' THEN current_promo_expense_usd ELSE 0.0 END) AS active_current_promo_expense_usd,
    sum(CASE WHEN pax_label = 'Resurrected Pax' THEN current_promo_expense_usd ELSE 0.0 END) AS ressurrected_current_promo_expense_usd,
    sum(CASE WHEN pax_label = 'Not Found in past 8 weeks' THEN current_promo_expense_usd ELSE 0.0 END) AS unknown_current_promo_expense_usd,
    week_of AS partition_date
FROM ({{label_by_brand}})
GROUP BY business_name, week_of
