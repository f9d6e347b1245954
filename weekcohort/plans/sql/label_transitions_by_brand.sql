-- Pairs moving between last week's and this week's label, per brand and week 2025-05-05..2025-10-20.
WITH history AS (
    SELECT * FROM ({{customer_label_history}}) WHERE passenger_id IS NOT NULL AND business_name IS NOT NULL
),
moves AS (
    SELECT coalesce(a.business_name, b.business_name) AS business_name,
           coalesce(b.week_of, a.week_of + 7) AS week_of,
           coalesce(a.pax_label, 'None') AS from_label,
           coalesce(b.pax_label, 'None') AS to_label
    FROM history a
    FULL OUTER JOIN history b
      ON a.passenger_id = b.passenger_id AND a.business_name = b.business_name AND a.week_of + 7 = b.week_of
)
SELECT business_name, week_of, from_label, to_label, CAST(count(*) AS BIGINT) AS pairs
FROM moves
WHERE week_of BETWEEN DATE '2025-05-05' AND DATE '2025-10-20'
GROUP BY 1, 2, 3, 4
