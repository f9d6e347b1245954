-- Rollup rows of week 2025-06-02 once per distinct stripped tag of their cuisine text.
SELECT r.*, cuisine
FROM ({{rollup}}) r,
     unnest(list_distinct(list_transform(string_split(r.primary_cuisine_names, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')))) AS u(cuisine)
WHERE r.week_of = DATE '2025-06-02' AND r.primary_cuisine_names IS NOT NULL
