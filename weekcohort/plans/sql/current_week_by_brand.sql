-- Rollup rows of week 2025-06-02 flagged by a first order at the same brand that week.
WITH rollup AS ({{rollup}}), cohort AS ({{first_order_by_brand}})
SELECT r.*, CASE WHEN c.first_gf_indicator = 1 THEN 'First GF Order' END AS first_gf_order
FROM rollup r
LEFT JOIN cohort c
  ON r.passenger_id = c.passenger_id AND r.business_name = c.business_name AND r.week_of = c.week_of
WHERE r.week_of = DATE '2025-06-02'
