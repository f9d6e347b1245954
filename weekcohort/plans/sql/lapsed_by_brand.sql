-- Customer-brand pairs of the lookback with no week-2025-06-02 row of equal, non-NULL keys.
WITH rollup AS ({{rollup}}), past AS ({{lookback_by_brand}})
SELECT p.passenger_id, p.business_name,
    CASE
        WHEN date_diff('day', p.max_date_local, DATE '2025-06-02') <= 28 THEN 'Yet to order within 28 days'
        WHEN date_diff('day', p.max_date_local, DATE '2025-06-02') > 28 THEN 'Churn Pax'
        ELSE 'Error' END AS pax_label,
    p.no_of_orders AS past_no_of_orders, p.gmv_usd AS past_gmv_usd, p.promo_expense_usd AS past_promo_expense_usd
FROM past p
WHERE NOT EXISTS (
    SELECT 1 FROM rollup r
    WHERE r.week_of = DATE '2025-06-02' AND r.passenger_id = p.passenger_id AND r.business_name = p.business_name
)
