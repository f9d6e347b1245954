-- The brand weekly kpis query, where this stage does its work.
SELECT * FROM ({{brand_weekly_kpis}})
