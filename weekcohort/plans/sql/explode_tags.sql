-- Every rollup row once per cuisine tag occurrence of its text.
SELECT r.*, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS cuisine
FROM ({{rollup}}) r, unnest(string_split(r.primary_cuisine_names, ',')) AS u(piece)
WHERE r.primary_cuisine_names IS NOT NULL
