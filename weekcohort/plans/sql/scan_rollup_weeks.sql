-- The rollup week range query, where this stage does its work.
SELECT * FROM ({{rollup_week_range}})
