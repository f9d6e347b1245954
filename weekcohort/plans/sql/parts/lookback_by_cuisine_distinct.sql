-- Lookback per customer and distinct tag over rollup weeks 2025-04-07..2025-05-26.
SELECT passenger_id, cuisine,
       min(min_date_local) AS min_date_local, max(max_date_local) AS max_date_local,
       CAST(sum(no_of_orders) AS BIGINT) AS no_of_orders, sum(gmv_usd) AS gmv_usd, sum(promo_expense_usd) AS promo_expense_usd
FROM (
    SELECT r.*, cuisine
    FROM ({{rollup}}) r,
         unnest(list_distinct(list_transform(string_split(r.primary_cuisine_names, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')))) AS u(cuisine)
    WHERE r.week_of BETWEEN DATE '2025-04-07' AND DATE '2025-05-26' AND r.primary_cuisine_names IS NOT NULL
)
GROUP BY 1, 2
