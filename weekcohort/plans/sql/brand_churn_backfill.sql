-- Brand churn matrices for every report week 2025-04-28..2025-10-20.
WITH rollup AS ({{rollup}}),
weeks AS (SELECT CAST(w AS DATE) AS w FROM generate_series(DATE '2025-04-28', DATE '2025-10-20', INTERVAL 7 DAY) t(w)),
past AS (
    SELECT weeks.w, r.passenger_id, r.business_name, max(r.max_date_local) AS max_date_local,
           CAST(sum(r.no_of_orders) AS BIGINT) AS past_no_of_orders, sum(r.gmv_usd) AS past_gmv_usd,
           sum(r.promo_expense_usd) AS past_promo_expense_usd
    FROM rollup r JOIN weeks ON r.week_of BETWEEN weeks.w - 56 AND weeks.w - 7
    GROUP BY 1, 2, 3
),
lapsed AS (
    SELECT p.passenger_id, p.business_name, p.w AS week_of,
        CASE
            WHEN date_diff('day', p.max_date_local, p.w) <= 28 THEN 'Yet to order within 28 days'
            WHEN date_diff('day', p.max_date_local, p.w) > 28 THEN 'Churn Pax'
            ELSE 'Error' END AS pax_label,
        p.past_no_of_orders, p.past_gmv_usd, p.past_promo_expense_usd
    FROM past p
    WHERE NOT EXISTS (
        SELECT 1 FROM rollup r WHERE r.week_of = p.w AND r.passenger_id = p.passenger_id AND r.business_name = p.business_name
    )
)
SELECT
    business_name,
    week_of AS time_period,
    CAST(count(DISTINCT passenger_id) AS BIGINT) AS distinct_pax_id,
    CAST(sum(CASE WHEN pax_label = 'Yet to order within 28 days' THEN 1 ELSE 0 END) AS BIGINT) AS yet_to_order_within_28,
    CAST(sum(CASE WHEN pax_label = 'Churn Pax' THEN 1 ELSE 0 END) AS BIGINT) AS churn_pax,
    CAST(sum(CASE WHEN pax_label = 'Yet to order within 28 days' THEN past_no_of_orders ELSE 0 END) AS BIGINT) AS yet_to_order_past_no_of_orders,
    CAST(sum(CASE WHEN pax_label = 'Churn Pax' THEN past_no_of_orders ELSE 0 END) AS BIGINT) AS churn_pax_past_no_of_orders,
    sum(CASE WHEN pax_label = 'Yet to order within 28 days' THEN past_gmv_usd ELSE 0.0 END) AS yet_to_order_past_gmv_usd,
    sum(CASE WHEN pax_label = 'Churn Pax' THEN past_gmv_usd ELSE 0.0 END) AS churn_pax_past_gmv_usd,
    sum(CASE WHEN pax_label = 'Yet to order within 28 days' THEN past_promo_expense_usd ELSE 0.0 END) AS yet_to_order_past_promo_expense_usd,
    sum(CASE WHEN pax_label = 'Churn Pax' THEN past_promo_expense_usd ELSE 0.0 END) AS churn_pax_past_promo_expense_usd,
    week_of AS partition_date
FROM lapsed
GROUP BY business_name, week_of
