SELECT origin, dest, count(*) AS n_flights, count(*) FILTER (WHERE cancelled = 1) AS n_cancelled,
       count(*) FILTER (WHERE diverted = 1) AS n_diverted,
       avg(arr_delay_minutes) FILTER (WHERE cancelled = 0 AND diverted = 0) AS avg_delay
FROM flights GROUP BY origin, dest
