-- Non-empty cuisine tags grouped by lower-case key, with spellings and outlets.
SELECT lower(cuisine) AS tag_key, list_sort(list_distinct(list(cuisine))) AS spellings, CAST(count(DISTINCT merchant_id) AS BIGINT) AS outlets
FROM ({{merchant_cuisine_tags}})
WHERE cuisine <> ''
GROUP BY 1
