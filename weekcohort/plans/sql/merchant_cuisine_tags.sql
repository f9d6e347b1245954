-- Each outlet's stripped cuisine tags with their number of occurrences.
SELECT merchant_id, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS cuisine, CAST(count(*) AS INTEGER) AS occurrences
FROM merchants, unnest(string_split(primary_cuisine_names, ',')) AS u(piece)
WHERE primary_cuisine_names IS NOT NULL
GROUP BY 1, 2
