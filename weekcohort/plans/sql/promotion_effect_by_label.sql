-- Customers of each brand, label and week by promotion, and what they order in the four weeks after it.
WITH pairs AS (
    SELECT passenger_id, business_name, week_of, sum(promo_expense_usd) AS promo, sum(gmv_usd) AS gmv
    FROM ({{rollup}}) WHERE passenger_id IS NOT NULL AND business_name IS NOT NULL GROUP BY 1, 2, 3
),
followed AS (
    SELECT p.passenger_id, p.business_name, p.week_of, any_value(p.promo) AS promo, count(l.week_of) AS later_weeks, sum(l.gmv) AS later_gmv
    FROM pairs p LEFT JOIN pairs l
        ON l.passenger_id = p.passenger_id AND l.business_name = p.business_name AND l.week_of > p.week_of AND l.week_of <= p.week_of + 28
    WHERE p.week_of BETWEEN DATE '2025-04-28' AND DATE '2025-09-22'
    GROUP BY 1, 2, 3
)
SELECT business_name, pax_label, coalesce(promo > 0, false) AS with_promo, count(*) AS pairs,
    count(*) FILTER (later_weeks > 0) AS reordered_pairs, count(*) FILTER (later_weeks > 0) / count(*) AS reorder_rate,
    sum(promo) AS promo_expense_usd, sum(later_gmv) AS later_gmv_usd
FROM followed JOIN ({{customer_label_history}}) USING (passenger_id, business_name, week_of)
GROUP BY 1, 2, 3
