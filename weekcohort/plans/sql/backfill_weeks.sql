-- The brand lifecycle backfill query, where this stage does its work.
SELECT * FROM ({{brand_lifecycle_backfill}})
