WITH l AS (
    SELECT year, month,
           CAST(CAST(timezone('UTC', received_at) AS DATE) - (make_date(year, month, 1) + INTERVAL 1 MONTH)::DATE AS INTEGER)
               AS lag_days
    FROM flights
)
SELECT year, month, count(*) AS n_reports, count(*) FILTER (WHERE lag_days > 30) AS n_late,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY year, month
