-- Rollup rows of weeks 2025-05-05 through 2025-05-26.
SELECT * FROM ({{rollup}}) WHERE partition_date BETWEEN DATE '2025-05-05' AND DATE '2025-05-26'
