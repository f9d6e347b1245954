-- The cuisine churn query, where this stage does its work.
SELECT * FROM ({{cuisine_churn}})
