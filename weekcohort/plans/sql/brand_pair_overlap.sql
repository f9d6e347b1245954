-- The 100 brand pairs with most common customers.
WITH members AS (
    SELECT DISTINCT passenger_id, business_name FROM ({{rollup}}) WHERE passenger_id IS NOT NULL AND business_name IS NOT NULL
),
pairs AS (
    SELECT a.business_name AS brand_a, b.business_name AS brand_b, count(*) AS shared_customers
    FROM members a JOIN members b ON a.passenger_id = b.passenger_id AND a.business_name < b.business_name
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY shared_customers DESC, brand_a, brand_b) AS INT) AS rank, brand_a, brand_b, shared_customers
FROM pairs QUALIFY rank <= 100
