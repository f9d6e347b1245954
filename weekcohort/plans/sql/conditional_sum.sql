-- The cuisine lifecycle query, where this stage does its work.
SELECT * FROM ({{cuisine_lifecycle}})
