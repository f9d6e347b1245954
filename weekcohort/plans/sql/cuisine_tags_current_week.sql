-- Rollup rows of week 2025-06-02 once per cuisine tag occurrence.
SELECT r.*, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS cuisine
FROM ({{rollup}}) r, unnest(string_split(r.primary_cuisine_names, ',')) AS u(piece)
WHERE r.week_of = DATE '2025-06-02' AND r.primary_cuisine_names IS NOT NULL
