-- Rows of the rollup and the three reports by week; a week without rows counts 0.
WITH stored AS (
    SELECT 'rollup' AS output, week_of AS w FROM ({{rollup}})
    UNION ALL SELECT 'brand_lifecycle', week_of FROM ({{brand_lifecycle_backfill}})
    UNION ALL SELECT 'cuisine_lifecycle', week_of FROM ({{cuisine_lifecycle_backfill}})
    UNION ALL SELECT 'brand_churn', time_period FROM ({{brand_churn_backfill}})
),
wanted AS (
    SELECT o.output, CAST(d.w AS DATE) AS w
    FROM (VALUES ('rollup', DATE '2025-03-03'), ('brand_lifecycle', DATE '2025-04-28'), ('cuisine_lifecycle', DATE '2025-04-28'), ('brand_churn', DATE '2025-04-28')) o(output, since)
    JOIN generate_series(DATE '2025-03-03', DATE '2025-10-20', INTERVAL 7 DAY) d(w) ON d.w >= o.since
)
SELECT wanted.output, wanted.w AS partition_date, count(stored.w) AS rows
FROM wanted LEFT JOIN stored ON stored.output = wanted.output AND stored.w = wanted.w
GROUP BY 1, 2
