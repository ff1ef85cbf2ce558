SELECT origin, year, month, count(*) AS n_flights, avg(dep_delay_minutes) AS avg_dep_delay,
       avg(arr_delay_minutes) AS avg_arr_delay
FROM flights WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY origin, year, month
