WITH legs AS (
    SELECT * FROM flights
    WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND dep_time IS NOT NULL
      AND arr_time IS NOT NULL AND arr_delay_minutes IS NOT NULL AND cancelled = 0 AND diverted = 0
)
SELECT a.origin, b.dest, count(*) AS n_trips, sum(a.arr_delay_minutes + b.arr_delay_minutes) AS sum_delay,
       sum(a.arr_delay_minutes + b.arr_delay_minutes) / count(*) AS avg_delay
FROM legs a JOIN legs b ON a.dest = b.origin AND a.flight_date = b.flight_date AND a.arr_time < b.dep_time
WHERE a.origin <> a.dest AND b.origin <> b.dest AND a.origin <> b.dest
GROUP BY a.origin, b.dest
