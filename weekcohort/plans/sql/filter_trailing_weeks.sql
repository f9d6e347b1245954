-- Rollup rows of weeks 2025-04-07 through 2025-05-26.
SELECT * FROM ({{rollup}}) WHERE partition_date >= DATE '2025-04-07' AND partition_date < DATE '2025-06-02'
