-- Platform lifecycle mix of week 2025-06-02: a pair is a customer, sums are never weighted.
WITH rollup AS ({{rollup}}),
cohort AS (SELECT DISTINCT passenger_id FROM ({{first_order_by_brand}})),
cur AS (
    SELECT passenger_id, CAST(sum(no_of_orders) AS BIGINT) AS current_no_of_orders,
           sum(gmv_usd) AS current_gmv_usd, sum(promo_expense_usd) AS current_promo_expense_usd
    FROM rollup WHERE week_of = DATE '2025-06-02' AND passenger_id IS NOT NULL GROUP BY 1
),
past AS (
    SELECT passenger_id, max(max_date_local) AS max_date_local
    FROM rollup WHERE week_of BETWEEN DATE '2025-04-07' AND DATE '2025-05-26' AND passenger_id IS NOT NULL GROUP BY 1
),
labelled AS (
    SELECT cur.*, DATE '2025-06-02' AS week_of,
        CASE
            WHEN c.passenger_id IS NOT NULL THEN 'First GF order'
            WHEN date_diff('day', p.max_date_local, DATE '2025-06-02') <= 28 THEN 'Active Pax'
            WHEN date_diff('day', p.max_date_local, DATE '2025-06-02') > 28 THEN 'Resurrected Pax'
            WHEN p.passenger_id IS NULL THEN 'Not Found in past 8 weeks'
            ELSE 'Error' END AS pax_label
    FROM cur
    LEFT JOIN past p ON cur.passenger_id = p.passenger_id
    LEFT JOIN cohort c ON cur.passenger_id = c.passenger_id
)
SELECT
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
    sum(CASE WHEN pax_label = 'Not Found in past 8 weeks' THEN current_promo_expense_usd ELSE 0.0 END) AS unknown_current_promo_expense_usd
FROM labelled
GROUP BY week_of
