-- The weekly rollup all cities query, where this stage does its work.
SELECT * FROM ({{weekly_rollup_all_cities}})
