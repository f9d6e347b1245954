-- The rollup backfill query, where this stage does its work.
SELECT * FROM ({{rollup_backfill}})
