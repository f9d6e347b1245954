-- Rows stored by the weekly run of 2025-06-02: nine rollup weeks and the three reports.
WITH rollup AS ({{rollup}}),
weeks AS (SELECT CAST(w AS DATE) AS w FROM generate_series(DATE '2025-04-07', DATE '2025-06-02', INTERVAL 7 DAY) t(w))
SELECT 'rollup' AS output, weeks.w AS partition_date, CAST(count(r.week_of) AS BIGINT) AS rows
FROM weeks LEFT JOIN rollup r ON r.week_of = weeks.w
GROUP BY 1, 2
UNION ALL SELECT 'brand_lifecycle', DATE '2025-06-02', CAST(count(*) AS BIGINT) FROM ({{brand_lifecycle}})
UNION ALL SELECT 'cuisine_lifecycle', DATE '2025-06-02', CAST(count(*) AS BIGINT) FROM ({{cuisine_lifecycle}})
UNION ALL SELECT 'brand_churn', DATE '2025-06-02', CAST(count(*) AS BIGINT) FROM ({{brand_churn}})
