-- Lifecycle and churn pair counts per brand for activity thresholds 7..49 days, week 2025-06-02.
WITH t AS (SELECT unnest([7, 14, 21, 28, 35, 42, 49]) AS active_days),
cur AS (
    SELECT l.business_name, l.pax_label, date_diff('day', p.max_date_local, DATE '2025-06-02') AS gap
    FROM ({{label_by_brand}}) l
    LEFT JOIN ({{lookback_by_brand}}) p ON l.passenger_id = p.passenger_id AND l.business_name = p.business_name
),
gone AS (
    SELECT l.business_name, l.pax_label, date_diff('day', p.max_date_local, DATE '2025-06-02') AS gap
    FROM ({{lapsed_by_brand}}) l
    JOIN ({{lookback_by_brand}}) p ON l.passenger_id IS NOT DISTINCT FROM p.passenger_id AND l.business_name IS NOT DISTINCT FROM p.business_name
),
counts AS (
    SELECT t.active_days, business_name,
        CASE WHEN pax_label = 'First GF order' THEN 1 ELSE 0 END AS f,
        CASE WHEN pax_label IN ('Active Pax', 'Resurrected Pax') AND gap <= t.active_days THEN 1 ELSE 0 END AS a,
        CASE WHEN pax_label IN ('Active Pax', 'Resurrected Pax') AND gap > t.active_days THEN 1 ELSE 0 END AS r,
        CASE WHEN pax_label = 'Not Found in past 8 weeks' THEN 1 ELSE 0 END AS u,
        0 AS y, 0 AS c
    FROM cur, t
    UNION ALL
    SELECT t.active_days, business_name, 0, 0, 0, 0,
        CASE WHEN gap <= t.active_days THEN 1 ELSE 0 END,
        CASE WHEN gap > t.active_days THEN 1 ELSE 0 END
    FROM gone, t
)
SELECT CAST(active_days AS INTEGER) AS active_days, business_name,
    CAST(sum(f) AS BIGINT) AS first_gf_order_pax, CAST(sum(a) AS BIGINT) AS active_pax,
    CAST(sum(r) AS BIGINT) AS ressurrected_pax, CAST(sum(u) AS BIGINT) AS unknown_pax,
    CAST(sum(y) AS BIGINT) AS yet_to_order_within_t, CAST(sum(c) AS BIGINT) AS churn_pax
FROM counts
GROUP BY 1, 2
