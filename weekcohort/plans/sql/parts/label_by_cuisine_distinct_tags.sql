-- Tags repeated in one text count once. One labelled row per customer and cuisine tag of week 2025-06-02. Sums of a first-order pair count once
-- for each two of its cohort rows, so k cohort rows weigh k * k.
WITH this_week AS (
    SELECT passenger_id, cuisine, sum(no_of_orders) AS orders, sum(gmv_usd) AS gmv, sum(promo_expense_usd) AS promo
    FROM ({{cuisine_tags_current_week_distinct}})
    GROUP BY passenger_id, cuisine
),
first_orders AS (SELECT passenger_id, cuisine, count(*) AS k FROM ({{first_order_by_cuisine_distinct}}) GROUP BY passenger_id, cuisine),
history AS ({{lookback_by_cuisine_distinct}})
SELECT passenger_id, cuisine, DATE '2025-06-02' AS week_of,
    CASE
        WHEN f.k > 0 THEN 'First GF order'
        WHEN h.no_of_orders IS NULL THEN 'Not Found in past 8 weeks'
        WHEN h.max_date_local IS NULL THEN 'Error'
        WHEN CAST(h.max_date_local AS DATE) >= DATE '2025-05-05' THEN 'Active Pax'
        ELSE 'Resurrected Pax'
    END AS pax_label,
    CAST(t.orders * coalesce(f.k * f.k, 1) AS BIGINT) AS current_no_of_orders,
    t.gmv * coalesce(f.k * f.k, 1) AS current_gmv_usd,
    t.promo * coalesce(f.k * f.k, 1) AS current_promo_expense_usd,
    h.no_of_orders AS past_no_of_orders, h.gmv_usd AS past_gmv_usd, h.promo_expense_usd AS past_promo_expense_usd
FROM this_week t
LEFT JOIN first_orders f USING (passenger_id, cuisine)
LEFT JOIN history h USING (passenger_id, cuisine)
