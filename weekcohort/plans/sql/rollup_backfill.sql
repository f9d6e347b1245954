-- Stored rollup of weeks 2025-03-03..2025-10-20 (the one-day week after is not stored).
SELECT * FROM ({{rollup}}) WHERE partition_date <= DATE '2025-10-20'
