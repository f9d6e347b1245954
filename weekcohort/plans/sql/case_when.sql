-- The label by cuisine query, where this stage does its work.
SELECT * FROM ({{label_by_cuisine}})
