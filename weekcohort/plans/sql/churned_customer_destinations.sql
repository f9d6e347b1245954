-- Churned customers of week 2025-06-02, and the brands they ordered from in the five weeks up to it.
WITH churned AS (
    SELECT passenger_id, business_name FROM ({{lapsed_by_brand}})
    WHERE pax_label = 'Churn Pax' AND passenger_id IS NOT NULL AND business_name IS NOT NULL
),
recent AS (SELECT DISTINCT passenger_id, business_name FROM ({{rollup}}) WHERE week_of BETWEEN DATE '2025-05-05' AND DATE '2025-06-02'),
totals AS (
    SELECT business_name, count(*) AS churned_customers,
        count(*) FILTER (passenger_id IN (SELECT passenger_id FROM recent WHERE passenger_id IS NOT NULL)) AS stayed_customers
    FROM churned GROUP BY 1
),
moves AS (
    SELECT c.business_name, r.business_name AS top_brand, count(*) AS top_brand_customers
    FROM churned c JOIN recent r ON c.passenger_id = r.passenger_id AND r.business_name IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY c.business_name ORDER BY count(*) DESC, r.business_name) = 1
)
SELECT t.business_name, t.churned_customers, t.stayed_customers, t.churned_customers - t.stayed_customers AS left_customers,
    m.top_brand, coalesce(m.top_brand_customers, 0) AS top_brand_customers
FROM totals t LEFT JOIN moves m ON t.business_name = m.business_name
