-- Tag rows of week 2025-06-02 flagged by a first order carrying the tag that week.
WITH tagged AS ({{cuisine_tags_current_week}}), cohort AS ({{first_order_by_cuisine}})
SELECT t.*, CASE WHEN c.first_gf_indicator = 1 THEN 'First GF Order' END AS first_gf_order
FROM tagged t
LEFT JOIN cohort c ON t.passenger_id = c.passenger_id AND t.cuisine = c.cuisine AND t.week_of = c.week_of
