-- A resumed backfill stores the same table as an uninterrupted one.
SELECT * FROM ({{rollup_backfill}})
