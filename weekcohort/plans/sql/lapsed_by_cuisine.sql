-- Customer-tag pairs of the lookback with no week-2025-06-02 tag row of equal, non-NULL keys.
WITH tagged AS ({{cuisine_tags_current_week}}), past AS ({{lookback_by_cuisine}})
SELECT p.passenger_id, p.cuisine,
    CASE
        WHEN date_diff('day', p.max_date_local, DATE '2025-06-02') <= 28 THEN 'Yet to order within 28 days'
        WHEN date_diff('day', p.max_date_local, DATE '2025-06-02') > 28 THEN 'Churn Pax'
        ELSE 'Error' END AS pax_label,
    p.no_of_orders AS past_no_of_orders, p.gmv_usd AS past_gmv_usd, p.promo_expense_usd AS past_promo_expense_usd
FROM past p
WHERE NOT EXISTS (
    SELECT 1 FROM tagged t WHERE t.passenger_id = p.passenger_id AND t.cuisine = p.cuisine
)
