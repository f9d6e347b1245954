-- Returning pairs of week 2025-06-02 per brand and days since their last lookback order.
SELECT l.business_name, CAST(date_diff('day', p.max_date_local, DATE '2025-06-02') AS INTEGER) AS gap_days, CAST(count(*) AS BIGINT) AS pairs
FROM ({{label_by_brand}}) l
JOIN ({{lookback_by_brand}}) p ON l.passenger_id = p.passenger_id AND l.business_name = p.business_name
WHERE l.pax_label IN ('Active Pax', 'Resurrected Pax')
GROUP BY 1, 2
