-- The ten cuisine tags with the highest USD GMV in each week 2025-03-03..2025-10-20.
SELECT week_of, CAST(rank AS INTEGER) AS rank, cuisine, gmv_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY week_of ORDER BY gmv_usd DESC, cuisine ASC) AS rank
    FROM ({{cuisine_weekly_kpis}})
    WHERE week_of <= DATE '2025-10-20' AND gmv_usd IS NOT NULL
) WHERE rank <= 10
