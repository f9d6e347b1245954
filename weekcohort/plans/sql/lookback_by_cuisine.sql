-- Per customer and cuisine tag over rollup weeks 2025-04-07..2025-05-26, once per tag occurrence.
SELECT passenger_id, cuisine,
       min(min_date_local) AS min_date_local, max(max_date_local) AS max_date_local,
       CAST(sum(no_of_orders) AS BIGINT) AS no_of_orders, sum(gmv_usd) AS gmv_usd, sum(promo_expense_usd) AS promo_expense_usd
FROM (
    SELECT r.*, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS cuisine
    FROM ({{rollup}}) r, unnest(string_split(r.primary_cuisine_names, ',')) AS u(piece)
    WHERE r.week_of BETWEEN DATE '2025-04-07' AND DATE '2025-05-26' AND r.primary_cuisine_names IS NOT NULL
)
GROUP BY 1, 2
