-- The brand label matrix of week 2025-06-02.
SELECT * EXCLUDE (partition_date) FROM ({{brand_lifecycle}})
