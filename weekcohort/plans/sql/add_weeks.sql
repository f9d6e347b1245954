-- The lookback by brand query, where this stage does its work.
SELECT * FROM ({{lookback_by_brand}})
