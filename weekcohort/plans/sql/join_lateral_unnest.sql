-- The cuisine tags current week query, where this stage does its work.
SELECT * FROM ({{cuisine_tags_current_week}})
