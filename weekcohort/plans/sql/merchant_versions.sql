-- Outlet versions with validity intervals from the snapshot and the change feed.
WITH changes AS (SELECT DISTINCT ON (change_id) * FROM merchant_updates),
events AS (
    SELECT merchant_id, business_name, outlet_name, primary_cuisine_names, city_id,
           CAST(NULL AS BIGINT) AS change_id, CAST(NULL AS TIMESTAMPTZ) AS changed_at, 'snapshot' AS op, 0 AS seq
    FROM merchants
    UNION ALL
    SELECT merchant_id, business_name, outlet_name, primary_cuisine_names, city_id, change_id, changed_at, op, 1 FROM changes
),
ordered AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY merchant_id ORDER BY seq, changed_at, change_id) AS valid_to,
           bool_or(op = 'snapshot') OVER (PARTITION BY merchant_id) AS has_snapshot
    FROM events
),
first_insert AS (
    SELECT merchant_id, min(changed_at) AS at FROM changes WHERE op = 'insert' GROUP BY 1
),
kept AS (
    SELECT o.* FROM ordered o LEFT JOIN first_insert f ON o.merchant_id = f.merchant_id
    WHERE o.op <> 'delete' AND (o.has_snapshot OR (f.at IS NOT NULL AND o.changed_at >= f.at))
)
SELECT merchant_id,
       CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY seq, changed_at, change_id) - CASE WHEN has_snapshot THEN 1 ELSE 0 END AS INTEGER) AS version_no,
       business_name, outlet_name, primary_cuisine_names, city_id, change_id, changed_at AS valid_from, valid_to
FROM kept
