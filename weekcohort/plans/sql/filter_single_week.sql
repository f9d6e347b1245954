-- Rollup rows of week 2025-06-02.
SELECT * FROM ({{rollup}}) WHERE partition_date = DATE '2025-06-02'
