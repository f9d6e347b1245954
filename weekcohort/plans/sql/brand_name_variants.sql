-- Brand names differing only in case or surrounding whitespace.
SELECT lower(regexp_replace(business_name, '^\s+|\s+$', '', 'g')) AS brand_key,
       list_sort(list_distinct(list(business_name))) AS variants, CAST(count(*) AS BIGINT) AS outlets
FROM merchants WHERE business_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT business_name) >= 2
