-- Weekly customers, orders, USD GMV and promotion per cuisine tag occurrence, from the rollup.
SELECT regexp_replace(piece, '^\s+|\s+$', '', 'g') AS cuisine, week_of, CAST(count(DISTINCT passenger_id) AS BIGINT) AS customers,
       CAST(sum(no_of_orders) AS BIGINT) AS orders, sum(gmv_usd) AS gmv_usd, sum(promo_expense_usd) AS promo_expense_usd
FROM ({{rollup}}) r, unnest(string_split(r.primary_cuisine_names, ',')) AS u(piece)
WHERE r.primary_cuisine_names IS NOT NULL
GROUP BY 1, 2
