-- Every pair of customer and brand in a week or the week before it, by whether they ordered in each and earlier.
WITH pairs AS (
    SELECT passenger_id, business_name, week_of, coalesce(sum(gmv_usd), 0) AS gmv
    FROM ({{rollup}}) WHERE passenger_id IS NOT NULL AND business_name IS NOT NULL GROUP BY 1, 2, 3
),
since AS (SELECT passenger_id, business_name, min(week_of) AS first_week FROM pairs GROUP BY 1, 2),
now AS (SELECT * FROM pairs WHERE week_of BETWEEN DATE '2025-04-28' AND DATE '2025-10-20'),
before AS (
    SELECT passenger_id, business_name, CAST(week_of + 7 AS DATE) AS week_of, gmv FROM pairs
    WHERE week_of + 7 BETWEEN DATE '2025-04-28' AND DATE '2025-10-20'
),
moves AS (
    SELECT business_name, week_of, coalesce(n.gmv, 0) AS gmv, coalesce(b.gmv, 0) AS previous,
        CASE WHEN n.gmv IS NULL THEN 'lost' WHEN b.gmv IS NOT NULL THEN 'retained' WHEN s.first_week < week_of THEN 'returned' ELSE 'new' END AS kind
    FROM now n FULL JOIN before b USING (passenger_id, business_name, week_of)
    JOIN since s USING (passenger_id, business_name)
)
SELECT business_name, week_of, sum(previous) AS previous_gmv_usd, sum(gmv) AS gmv_usd,
    count(*) FILTER (kind = 'new') AS new_customers, count(*) FILTER (kind = 'returned') AS returned_customers,
    count(*) FILTER (kind = 'retained') AS retained_customers, count(*) FILTER (kind = 'lost') AS lost_customers,
    sum(if(kind = 'new', gmv, 0)) AS new_gmv_usd, sum(if(kind = 'returned', gmv, 0)) AS returned_gmv_usd,
    sum(if(kind = 'retained', previous, 0)) AS retained_previous_gmv_usd, sum(if(kind = 'retained', gmv, 0)) AS retained_gmv_usd,
    sum(if(kind = 'lost', previous, 0)) AS lost_gmv_usd
FROM moves GROUP BY 1, 2
