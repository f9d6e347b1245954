-- Per order week: rows, rows ingested after the week closed in their city's local time, and the longest delay.
WITH rows AS (
    SELECT CAST(date_trunc('week', CAST(b.date_local AS DATE)) AS DATE) AS week_of,
           epoch_us(b.ingested_at) AS ingested_us,
           epoch_us(b.date_local) - CAST(c.utc_offset_minutes AS BIGINT) * 60000000 AS ordered_us,
           epoch_us(CAST(CAST(date_trunc('week', CAST(b.date_local AS DATE)) AS DATE) + 7 AS TIMESTAMP)) - CAST(c.utc_offset_minutes AS BIGINT) * 60000000 AS closes_us
    FROM bookings b LEFT JOIN cities c ON b.city_id = c.city_id
    WHERE b.date_local IS NOT NULL AND b.date_local >= TIMESTAMP '2000-01-01 00:00:00'
)
SELECT week_of, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ingested_us > closes_us) AS BIGINT) AS late_rows,
       max((ingested_us - ordered_us) / 3600000000.0) AS max_delay_hours
FROM rows GROUP BY 1
