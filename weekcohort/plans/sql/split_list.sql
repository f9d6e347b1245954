-- Each comma-separated piece of each outlet's cuisine text, with its position and stripped form.
SELECT merchant_id, CAST(pos - 1 AS INTEGER) AS position, piece, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS cuisine
FROM (
    SELECT merchant_id, unnest(string_split(primary_cuisine_names, ',')) AS piece,
           unnest(generate_series(1, len(string_split(primary_cuisine_names, ',')))) AS pos
    FROM merchants WHERE primary_cuisine_names IS NOT NULL
)
